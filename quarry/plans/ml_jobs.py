"""Model jobs: spend regression, passenger survival, account churn and ship crew size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import composite_key, in_fraction
from quarry.functions.parse import csv_fields
from quarry.operators import ml
from quarry.operators.missing import drop_incomplete
from quarry.operators.relational import split_label, with_earlier
from quarry.session import scratch_path
from quarry.sources.tables import read_table

SPEND_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
SPEND_LABEL = "yearly_amount_spent"
PASSENGER_COLUMNS = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
CHURN_FEATURES = ["age", "total_purchase", "account_manager", "years", "num_sites"]
SHIP_FEATURES = ["age", "tonnage", "passengers", "length", "cabins", "passenger_density", "cruise_line_index"]


# ---- spend regression -------------------------------------------------------------------------


def spend_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rows with all four features and the label present, with a repeatable train flag by email."""
    rows = read_table(spark, data_dir, "spend_history")
    ml.require_numeric(rows, [*SPEND_FEATURES, SPEND_LABEL])
    rows = drop_incomplete(rows, [*SPEND_FEATURES, SPEND_LABEL])
    return rows.withColumn("is_train", F.coalesce(in_fraction(F.col("email"), 0.7), F.lit(False)))


def train_spend_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, overwrite: bool = False):
    """Fit the spend model on the training part and, given ``model_dir``, save it there."""
    rows = spend_usable_rows(spark, data_dir)
    model = ml.fit_linear(rows.where("is_train"), SPEND_FEATURES, SPEND_LABEL, prediction="prediction")
    if model_dir:
        ml.save_model(model, model_dir, overwrite=overwrite)
    return model, rows


def spend_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, evaluate on held-out customers and save the spend model; one row of figures."""
    model_dir = model_dir or scratch_path(spark, "spend-model")
    model, rows = train_spend_model(spark, data_dir, model_dir)
    coefficients, intercept = ml.linear_parts(model)
    report = ml.regression_fit_report(model.transform(rows), SPEND_LABEL, "prediction", F.col("is_train"))
    return report.select(
        F.array(*[F.lit(c) for c in coefficients]).cast("array<double>").alias("coefficients"),
        F.lit(intercept).alias("intercept"),
        "train_r2",
        "test_rmse",
        "test_r2",
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
    )


def spend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out customer: actual spend, predicted spend, and the difference."""
    model, rows = train_spend_model(spark, data_dir)
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select(
        "email",
        SPEND_LABEL,
        "prediction",
        (F.col(SPEND_LABEL) - F.col("prediction")).alias("residual"),
    )


def spend_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spend row labelled 'train' or 'test' by the MD5 bucket of its email."""
    rows = read_table(spark, data_dir, "spend_history")
    return rows.select("email", split_label(F.col("email"), 0.7).alias("split"))


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score held-out rows with the fitted model and with a copy saved and loaded in a new session."""
    model_dir = model_dir or scratch_path(spark, "spend-model")
    model, rows = train_spend_model(spark, data_dir, model_dir)
    loaded = ml.load_model(model_dir, session=spark.newSession())
    test = rows.where(~F.col("is_train"))
    before = model.transform(test).withColumnRenamed("prediction", "prediction_before").drop("features")
    after = loaded.transform(before).withColumnRenamed("prediction", "prediction_after")
    return after.select("email", "prediction_before", "prediction_after")


def parse_spend_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Add the four spend features parsed from a comma-separated line, and a ``bad`` flag."""
    fields, bad = csv_fields(F.col(col), SPEND_FEATURES)
    return df.select("*", *fields, bad)


def spend_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed spend features for every arriving record; lines that do not parse are flagged bad."""
    feed = read_table(spark, data_dir, "spend_feed")
    return parse_spend_lines(feed).select("arrived_at", "value", *SPEND_FEATURES, "bad")


def score_spend_records(parsed: DataFrame, model) -> DataFrame:
    """Apply the spend model to parsed records; bad records keep null features and a null prediction."""
    scored = model.transform(parsed).withColumn(
        "predictions", F.when(~F.col("bad"), F.col("prediction"))
    )
    return scored.select("arrived_at", "value", *SPEND_FEATURES, "predictions", "bad")


def spend_batch_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the whole spend feed at once with the saved spend model."""
    model_dir = model_dir or scratch_path(spark, "spend-model")
    train_spend_model(spark, data_dir, model_dir)
    model = ml.load_model(model_dir)
    feed = parse_spend_lines(read_table(spark, data_dir, "spend_feed"))
    return score_spend_records(feed, model)


# ---- passenger survival ------------------------------------------------------------------------


def passenger_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with every modelling column present."""
    rows = read_table(spark, data_dir, "passengers").select("passenger_id", *PASSENGER_COLUMNS)
    return drop_incomplete(rows, PASSENGER_COLUMNS)


def passenger_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For sex and embarked: each value's frequency and its index (most frequent 0, ties alphabetical)."""
    rows = read_table(spark, data_dir, "passengers")
    values = rows.select(
        F.inline(
            F.array(
                F.struct(F.lit("sex").alias("column_name"), F.col("sex").alias("value")),
                F.struct(F.lit("embarked").alias("column_name"), F.col("embarked").alias("value")),
            )
        )
    ).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vectors for sex and embarked (last category dropped), indices from all passengers."""
    rows = read_table(spark, data_dir, "passengers")
    sex_idx = ml.index_categories(["sex"]).fit(rows.where(F.col("sex").isNotNull()))
    emb_idx = ml.index_categories(["embarked"]).fit(rows.where(F.col("embarked").isNotNull()))
    both = rows.where(F.col("sex").isNotNull() & F.col("embarked").isNotNull())
    indexed = emb_idx.transform(sex_idx.transform(both))
    encoded = ml.one_hot(["sex_index", "embarked_index"]).fit(indexed).transform(indexed)
    return encoded.select(
        "passenger_id",
        F.col("sex_index").cast("int"),
        ml.as_array("sex_index_vec").alias("sex_vec"),
        F.col("embarked_index").cast("int"),
        ml.as_array("embarked_index_vec").alias("embarked_vec"),
    )


def fit_survival_pipeline(train: DataFrame, handle_invalid: str = "error"):
    """Cleaning, category indexing, one-hot encoding, assembly and logistic regression, fitted as one unit."""
    return ml.fit_classifier_pipeline(train, ["sex", "embarked"], ["pclass", "age", "sibsp", "parch", "fare"], "survived", handle_invalid)


def passenger_new_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Survival of new passengers, without an outcome column, by the stored model of the passengers with a known one.

    New passengers with a missing feature, or a category that no known passenger has, are left out.
    """
    rows = read_table(spark, data_dir, "passengers")
    is_known = F.coalesce(in_fraction(F.col("passenger_id"), 0.7), F.lit(False))
    model_dir = model_dir or scratch_path(spark, "survival-model")
    ml.save_model(fit_survival_pipeline(rows.where(is_known), "skip"), model_dir)
    scored = ml.positive_probability(ml.load_model(model_dir).transform(rows.where(~is_known).drop("survived")))
    return scored.select("passenger_id", "name", F.col("probability_1").alias("probability"), (F.col("probability_1") > 0.5).cast("int").alias("prediction"))


def _binary_eval(scored: DataFrame, label: str) -> DataFrame:
    scored = ml.positive_probability(scored)
    auc = ml.roc_auc(scored, label, "probability_1")
    return scored.agg(F.lit(auc).alias("test_auc"), *ml.hard_label_figures(label, "prediction"))


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the survival classifier on the training part and report ROC and hard-label AUC on the rest."""
    rows = passenger_complete_rows(spark, data_dir)
    is_train = F.coalesce(in_fraction(F.col("passenger_id"), 0.7), F.lit(False))
    train, test = rows.where(is_train), rows.where(~is_train)
    model = fit_survival_pipeline(train)
    figures = _binary_eval(model.transform(test), "survived")
    n_train = train.select(F.count(F.lit(1))).scalar()
    return figures.select("test_auc", "test_hard_auc", n_train.cast("long").alias("n_train"), F.col("n_test").cast("long"))


def passenger_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out passenger: true survival, predicted class (threshold 0.5) and survival probability."""
    rows = passenger_complete_rows(spark, data_dir)
    is_train = F.coalesce(in_fraction(F.col("passenger_id"), 0.7), F.lit(False))
    model = fit_survival_pipeline(rows.where(is_train))
    scored = ml.positive_probability(model.transform(rows.where(~is_train)))
    return scored.select(
        "passenger_id",
        "survived",
        F.col("prediction").cast("int").alias("prediction"),
        F.col("probability_1").alias("probability"),
    )


# ---- churn --------------------------------------------------------------------------------------


def _known_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts").where(F.col("churn").isNotNull())


def churn_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn classifier on the training accounts and measure it on the held-out ones."""
    rows = _known_accounts(spark, data_dir)
    is_train = F.coalesce(in_fraction(composite_key("names", "location"), 0.7), F.lit(False))
    train, test = rows.where(is_train), rows.where(~is_train)
    model = ml.fit_logistic(train, CHURN_FEATURES, "churn")
    figures = _binary_eval(model.transform(test), "churn")
    n_train = train.select(F.count(F.lit(1))).scalar()
    return figures.select(
        "test_auc", "test_hard_auc", "test_accuracy", n_train.cast("long").alias("n_train"), F.col("n_test").cast("long")
    )


def churn_refit_score_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on every account with a known outcome and score the accounts whose outcome is unknown."""
    accounts = read_table(spark, data_dir, "accounts")
    known = F.col("churn").isNotNull()
    scored = ml.refit_and_score(accounts.where(known), accounts.where(~known), CHURN_FEATURES, "churn")
    return scored.select("names", "company", "location", "onboard_date", "probability", F.col("prediction").cast("int").alias("prediction"))


# ---- stock prices -------------------------------------------------------------------------------


def stock_close_forecast(spark: SparkSession, data_dir: str, test_from: str = "2016-01-01", earlier: int = 4) -> DataFrame:
    """Each stock's next close from its newest ones, by one linear model for all stocks.

    The model learns from closes dated before ``test_from``.  Later ones give its error for each stock, beside the error of expecting no change.
    Quotes without a close are left out, repeated ones count once, and stocks with ``earlier`` quotes or fewer have no row.
    """
    quotes = read_table(spark, data_dir, "stock_quotes").select("symbol", "date", "close").where("close is not null and not isnan(close)").distinct()
    quotes, names = with_earlier(quotes, ["symbol"], "date", "close", earlier)
    following = F.lead(F.struct("date", "close")).over(Window.partitionBy("symbol").orderBy("date"))
    quotes = quotes.withColumn("next", following).where(F.col(names[-1]).isNotNull()).select("symbol", "date", "close", *names, F.col("next.date").alias("next_date"), F.col("next.close").alias("next_close"))
    is_test = F.col("next_date") >= F.lit(test_from).cast("date")
    train = quotes.where(~is_test)
    scored = quotes.withColumn("forecast", F.lit(None).cast("double")) if train.isEmpty() else ml.fit_linear(train, ["close", *names], "next_close", "forecast").transform(quotes)
    rmse = lambda guess: F.sqrt(F.avg(F.when(is_test, F.pow(F.col("next_close") - F.col(guess), 2))))
    last = F.max_by(F.struct("date", "close", "forecast"), "date").alias("last")
    found = scored.groupBy("symbol").agg(last, rmse("forecast").alias("test_rmse"), rmse("close").alias("naive_rmse"))
    return found.select("symbol", F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"), "last.forecast", "test_rmse", "naive_rmse")


# ---- ship crew ----------------------------------------------------------------------------------


def ship_crew_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares for crew size from size, age and cruise line (its frequency index used as a number)."""
    model, indexed = _ship_model(spark, data_dir)
    coefficients, intercept = ml.linear_parts(model)
    report = ml.regression_fit_report(model.transform(indexed), "crew", "prediction", F.col("is_train"))
    return report.select(
        F.array(*[F.lit(c) for c in coefficients]).cast("array<double>").alias("coefficients"),
        F.lit(intercept).alias("intercept"),
        "train_r2",
        "test_rmse",
        "test_r2",
        F.col("n_train").cast("long"),
        F.col("n_test").cast("long"),
    )


def _ship_model(spark: SparkSession, data_dir: str):
    ships = read_table(spark, data_dir, "ships")
    indexed = ml.index_categories(["cruise_line"]).fit(ships).transform(ships)
    key = composite_key("ship_name", "cruise_line", "age")
    indexed = indexed.withColumn("is_train", F.coalesce(in_fraction(key, 0.7), F.lit(False)))
    return ml.fit_linear(indexed.where("is_train"), SHIP_FEATURES, "crew"), indexed


def ship_crew_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out ship: actual crew, predicted crew and the difference, from the crew-size model."""
    model, indexed = _ship_model(spark, data_dir)
    return ml.residuals(model, indexed.where(~F.col("is_train")), "crew", keep=["ship_name", "cruise_line"])


SPEND_TRAIN_TEST_SPLIT_SQL = """
SELECT email, CASE WHEN ('0x' || substr(md5('42:' || email), 1, 8))::BIGINT < 0.7 * 4294967296
                   THEN 'train' ELSE 'test' END AS split
FROM spend_history
"""

PASSENGER_COMPLETE_ROWS_SQL = """
SELECT passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked FROM passengers
WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
  AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""

PASSENGER_CATEGORY_INDEX_SQL = """
WITH v AS (SELECT 'sex' AS column_name, sex AS value FROM passengers WHERE sex IS NOT NULL
           UNION ALL SELECT 'embarked', embarked FROM passengers WHERE embarked IS NOT NULL),
c AS (SELECT column_name, value, count(*)::BIGINT AS frequency FROM v GROUP BY ALL)
SELECT column_name, value, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1)::INTEGER AS index
FROM c
"""

PASSENGER_ONE_HOT_SQL = f"""
WITH idx AS ({PASSENGER_CATEGORY_INDEX_SQL}),
k AS (SELECT column_name, count(*) AS n FROM idx GROUP BY ALL),
p AS (SELECT passenger_id, s.index AS si, e.index AS ei FROM passengers
      JOIN idx s ON s.column_name = 'sex' AND s.value = passengers.sex
      JOIN idx e ON e.column_name = 'embarked' AND e.value = passengers.embarked)
SELECT passenger_id, si::INTEGER AS sex_index,
       list_transform(range((SELECT n FROM k WHERE column_name = 'sex') - 1), lambda i: CASE WHEN i = si THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS sex_vec,
       ei::INTEGER AS embarked_index,
       list_transform(range((SELECT n FROM k WHERE column_name = 'embarked') - 1), lambda i: CASE WHEN i = ei THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS embarked_vec
FROM p
"""

SPEND_FEED_PARSE_SQL = r"""
WITH p AS (SELECT arrived_at, value, list_transform(string_split(value, ','), lambda x: trim(x, ' ')) AS f FROM spend_feed),
g AS (SELECT *, len(f) = 4 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) AS ok FROM p)
SELECT arrived_at, value,
       CASE WHEN ok THEN f[1]::DOUBLE END AS avg_session_length, CASE WHEN ok THEN f[2]::DOUBLE END AS time_on_app,
       CASE WHEN ok THEN f[3]::DOUBLE END AS time_on_website, CASE WHEN ok THEN f[4]::DOUBLE END AS length_of_membership,
       NOT ok AS bad
FROM g
"""
