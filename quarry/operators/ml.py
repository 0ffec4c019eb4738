"""Model building with Spark ML: features, least squares, logistic regression, evaluation, storage.

Fitted models are ``PipelineModel``s that include their feature assembly, so
batch scoring, stream scoring and a reloaded model all share one code path.
Evaluation figures are computed in one aggregation pass over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def require_numeric(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail early, with the column name, when a feature or label column is not numeric."""
    for c in cols:
        if c not in df.columns:
            raise ValueError(f"missing column {c!r}")
        if not isinstance(df.schema[c].dataType, NumericType):
            raise TypeError(f"column {c!r} must be numeric, not {df.schema[c].dataType.simpleString()}")


def complete_rows_filter(cols: Sequence[str], texts: Sequence[str] = ()) -> SQLTransformer:
    """A pipeline stage that drops rows with a null or NaN in any of the numeric ``cols`` or a null in any of ``texts``."""
    checks = " AND ".join([f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in cols] + [f"`{c}` IS NOT NULL" for c in texts])
    return SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {checks}")


def assemble_features(cols: Sequence[str], out: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Numeric and vector columns, in order, joined into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid)


def index_categories(cols: Sequence[str], suffix: str = "_index", handle_invalid: str = "error") -> StringIndexer:
    """Category to index by falling frequency (most frequent 0, ties alphabetical)."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}{suffix}" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def one_hot(cols: Sequence[str], suffix: str = "_vec", handle_invalid: str = "error") -> OneHotEncoder:
    """Index to indicator vector with the last category dropped."""
    return OneHotEncoder(
        inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols], dropLast=True, handleInvalid=handle_invalid
    )


def fit_linear(df: DataFrame, features: Sequence[str], label: str, prediction: str = "prediction") -> PipelineModel:
    """Ordinary least squares with an intercept and no regularisation, solved exactly (normal equations).

    The Gram matrix is aggregated across the cluster, so the fit is one pass
    over the rows however many there are.  Rows with a missing feature or
    label are left out of the fit; the fitted model still scores every row
    (a row with a missing feature gets NaN, which callers turn into null).
    """
    require_numeric(df, [*features, label])
    from quarry.operators.missing import drop_incomplete

    df = drop_incomplete(df, [*features, label])
    stages = [
        assemble_features(features, handle_invalid="keep"),
        LinearRegression(
            featuresCol="features", labelCol=label, predictionCol=prediction, solver="normal", regParam=0.0, fitIntercept=True
        ),
    ]
    return Pipeline(stages=stages).fit(df)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, pre_stages: Sequence = (), max_iter: int = 200, tol: float = 1e-10
) -> PipelineModel:
    """Binary logistic regression by maximum likelihood (no regularisation), after optional preparation stages."""
    stages = [
        *pre_stages,
        assemble_features(features),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, maxIter=max_iter, tol=tol),
    ]
    return Pipeline(stages=stages).fit(df)


def linear_parts(model: PipelineModel) -> tuple[list[float], float]:
    """Coefficients and intercept of the regression stage (a few numbers, one per feature)."""
    reg = model.stages[-1]
    return [float(c) for c in reg.coefficients], float(reg.intercept)


def regression_fit_report(scored: DataFrame, label: str, prediction: str, is_train: Column) -> DataFrame:
    """Training R², test RMSE, test R² and both row counts from one aggregation over scored rows.

    R² is 1 - SSE / SST with SST taken around the mean of the same rows.
    """
    err2 = F.pow(F.col(label) - F.col(prediction), 2)
    y = F.col(label)
    train, test = is_train, ~is_train

    def r2(part: Column) -> Column:
        sse = F.sum(F.when(part, err2))
        sst = F.var_pop(F.when(part, y)) * F.count(F.when(part, y))
        return F.lit(1.0) - F.try_divide(sse, sst)

    return scored.agg(
        r2(train).alias("train_r2"),
        F.sqrt(F.avg(F.when(test, err2))).alias("test_rmse"),
        r2(test).alias("test_r2"),
        F.count(F.when(train, F.lit(1))).alias("n_train"),
        F.count(F.when(test, F.lit(1))).alias("n_test"),
    )


def positive_probability(model_output: DataFrame, out: str = "probability_1") -> DataFrame:
    """Add the probability of class 1 as a plain double."""
    return model_output.withColumn(out, vector_to_array(F.col("probability"))[1])


def roc_auc(scored: DataFrame, label: str, score: str) -> float:
    """Exact area under the ROC curve (tied scores count half), computed by a distributed sort."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data))


def hard_label_figures(label: str, prediction: str) -> list[Column]:
    """Aggregates for (TPR + TNR) / 2 and accuracy of 0/1 predictions, for use in one ``agg``."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    tpr = F.try_divide(F.sum(F.when((y == 1) & (p == 1), 1.0).otherwise(0.0)), F.sum(F.when(y == 1, 1.0).otherwise(0.0)))
    tnr = F.try_divide(F.sum(F.when((y == 0) & (p == 0), 1.0).otherwise(0.0)), F.sum(F.when(y == 0, 1.0).otherwise(0.0)))
    acc = F.avg(F.when(y == p, 1.0).otherwise(0.0))
    return [((tpr + tnr) / 2).alias("test_hard_auc"), acc.alias("test_accuracy"), F.count(F.lit(1)).alias("n_test")]


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Store a fitted model; an existing folder is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str, session=None) -> PipelineModel:
    """Load a stored model, optionally through another session (as a separate job would)."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def as_array(col: str) -> Column:
    """A vector column as ``array<double>`` (for results and storage outside Spark ML)."""
    return vector_to_array(F.col(col))


def predict(model: PipelineModel, df: DataFrame, prediction: str = "prediction", out: str = "predictions") -> DataFrame:
    """Score rows with a fitted pipeline; the regression output is named ``out``."""
    scored = model.transform(df)
    return scored.withColumnRenamed(prediction, out) if prediction != out else scored


def residuals(model: PipelineModel, df: DataFrame, label: str, keep: Sequence[str] = (), prediction: str = "prediction") -> DataFrame:
    """Label, prediction and label minus prediction for each row, with the ``keep`` key columns."""
    scored = model.transform(df)
    return scored.select(
        *keep, label, prediction, (F.col(label) - F.col(prediction)).alias("residual")
    )


def regression_metrics(model: PipelineModel, df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """RMSE and R² of a fitted regression on held-out rows, in one aggregation."""
    scored = model.transform(df)
    err2 = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.agg(
        F.sqrt(F.avg(err2)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err2), F.var_pop(label) * F.count(label))).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    )


def classification_results(model: PipelineModel, df: DataFrame, label: str) -> DataFrame:
    """True label beside predicted class (threshold 0.5) and the probability of class 1."""
    scored = positive_probability(model.transform(df))
    return scored.select(label, F.col("prediction").cast("int").alias("prediction"), F.col("probability_1").alias("probability"))


def fit_classifier_pipeline(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str, handle_invalid: str = "error"
) -> PipelineModel:
    """Drop incomplete rows, index and one-hot encode categories, assemble, fit logistic regression: one unit.

    Categories are numbered by their frequency in ``df`` (the training rows
    only), so scoring never sees statistics of held-out rows.  Rows without a label are not fitted; the
    fitted unit cleans by features alone and also scores rows that have no ``label`` column.
    """
    clean = df.where(F.col(label).isNotNull())
    stages = [complete_rows_filter(numeric, categorical)]
    features = list(numeric)
    if categorical:
        stages += [index_categories(categorical, handle_invalid=handle_invalid), one_hot([f"{c}_index" for c in categorical])]
        features = [*numeric, *[f"{c}_index_vec" for c in categorical]]
    return fit_logistic(clean, features, label, pre_stages=stages)


def refit_and_score(labelled: DataFrame, new: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit on every labelled row and score a second table, keeping its columns plus probability and prediction."""
    model = fit_logistic(labelled, features, label)
    scored = positive_probability(model.transform(new))
    return scored.drop("features", "rawPrediction", "probability").withColumnRenamed("probability_1", "probability")
