import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.hashing import in_fraction
from quarry.operators import ml
from quarry.plans import ml_jobs
from tests.conftest import data_root
from tests.helpers import assert_same_as_sql


def test_least_squares_matches_numpy(spark, small_dir):
    rows = ml_jobs.spend_usable_rows(spark, small_dir)
    train = rows.where("is_train")
    model = ml.fit_linear(train, ml_jobs.SPEND_FEATURES, ml_jobs.SPEND_LABEL)
    coefficients, intercept = ml.linear_parts(model)
    data = np.array([[*(r[c] for c in ml_jobs.SPEND_FEATURES), r[ml_jobs.SPEND_LABEL]] for r in train.collect()])
    x = np.hstack([data[:, :4], np.ones((len(data), 1))])
    beta, *_ = np.linalg.lstsq(x, data[:, 4], rcond=None)
    assert coefficients == pytest.approx(list(beta[:4]), rel=1e-6)
    assert intercept == pytest.approx(beta[4], rel=1e-6)


def test_train_report_matches_residuals(spark, small_dir):
    report = ml_jobs.spend_model_train(spark, small_dir).first()
    res = np.array([r.residual for r in ml_jobs.spend_residuals(spark, small_dir).collect()])
    assert report.n_test == len(res)
    assert report.test_rmse == pytest.approx(float(np.sqrt(np.mean(res**2))), rel=1e-9)


def test_non_numeric_feature_is_rejected(spark):
    df = spark.createDataFrame([("a", 1.0)], "x string, y double")
    with pytest.raises(TypeError):
        ml.fit_linear(df, ["x"], "y")


def _newton_logistic(x, y, iters=50):
    x = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        beta += np.linalg.solve(hess, grad)
    return beta


def test_logistic_is_maximum_likelihood(spark):
    accounts = spark.read.parquet(f"{data_root()}/sf0.01/accounts.parquet").where("churn IS NOT NULL")
    model = ml.fit_logistic(accounts, ml_jobs.CHURN_FEATURES, "churn")
    lr = model.stages[-1]
    rows = accounts.select(*ml_jobs.CHURN_FEATURES, "churn").collect()
    x = np.array([[float(r[c]) for c in ml_jobs.CHURN_FEATURES] for r in rows])
    y = np.array([float(r.churn) for r in rows])
    beta = _newton_logistic(x, y)
    assert list(lr.coefficients) == pytest.approx(list(beta[:-1]), rel=1e-4, abs=1e-6)
    assert lr.intercept == pytest.approx(beta[-1], rel=1e-4)


def test_auc_matches_pairwise_count(spark):
    # Made-up scores with ties across classes.
    pairs = [(1, 0.9), (0, 0.9), (1, 0.8), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.8), (1, 0.95)]
    df = spark.createDataFrame(pairs, "y int, s double")
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert ml.roc_auc(df, "y", "s") == pytest.approx(brute)
    hard = df.withColumn("p", (F.col("s") > 0.5).cast("int")).agg(*ml.hard_label_figures("y", "p")).first()
    tpr = sum(1 for y, s in pairs if y == 1 and s > 0.5) / len(pos)
    tnr = sum(1 for y, s in pairs if y == 0 and s <= 0.5) / len(neg)
    assert hard.test_hard_auc == pytest.approx((tpr + tnr) / 2)


def test_model_roundtrip_and_overwrite_rule(spark, small_dir, scratch):
    path = f"{scratch}/model"
    out = ml_jobs.model_roundtrip(spark, small_dir, path).collect()
    assert out and all(r.prediction_before == pytest.approx(r.prediction_after, rel=1e-12) for r in out)
    model = ml.load_model(path)
    with pytest.raises(Exception):
        ml.save_model(model, path)
    ml.save_model(model, path, overwrite=True)


def test_spend_parse_flags_bad_lines(spark):
    # Made-up feed lines: good, padded, empty, short, long and non-numeric.
    lines = ["1,2,3,4", " 1.5 , -2e1,+3.0,0.4", "", "1,2,3", "1,2,3,4,5", "1,n/a,3,4", "1,.5,3,4", "1,2.,3,4"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [(r.bad, r.avg_session_length, r.time_on_app) for r in ml_jobs.parse_spend_lines(df).collect()]
    assert got[0] == (False, 1.0, 2.0)
    assert got[1] == (False, 1.5, -20.0)
    assert all(g == (True, None, None) for g in got[2:])


def test_one_hot_drops_last_category(spark, small_dir):
    rows = ml_jobs.passenger_one_hot(spark, small_dir).collect()
    assert {len(r.sex_vec) for r in rows} == {1}
    assert {len(r.embarked_vec) for r in rows} == {2}
    for r in rows:
        assert sum(r.embarked_vec) == (1.0 if r.embarked_index < 2 else 0.0)


def test_unseen_category_raises_unless_kept(spark, small_dir):
    rows = ml_jobs.passenger_complete_rows(spark, small_dir)
    train = rows.where(F.col("embarked") != "Q")
    test = rows.where(F.col("embarked") == "Q")
    model = ml_jobs.fit_survival_pipeline(train)
    with pytest.raises(Exception):
        model.transform(test).collect()
    kept = ml_jobs.fit_survival_pipeline(train, handle_invalid="skip")
    assert kept.transform(test).count() == 0


def test_survival_split_is_keyed(spark, small_dir):
    rows = ml_jobs.passenger_complete_rows(spark, small_dir)
    out = ml_jobs.passenger_survival_model(spark, small_dir).first()
    n_train = rows.where(in_fraction(F.col("passenger_id"), 0.7)).count()
    assert (out.n_train, out.n_train + out.n_test) == (n_train, rows.count())
    assert 0.5 <= out.test_auc <= 1.0


CASES = [
    (ml_jobs.spend_train_test_split, ml_jobs.SPEND_TRAIN_TEST_SPLIT_SQL),
    (ml_jobs.passenger_complete_rows, ml_jobs.PASSENGER_COMPLETE_ROWS_SQL),
    (ml_jobs.passenger_category_index, ml_jobs.PASSENGER_CATEGORY_INDEX_SQL),
    (ml_jobs.passenger_one_hot, ml_jobs.PASSENGER_ONE_HOT_SQL),
    (ml_jobs.spend_feed_parse, ml_jobs.SPEND_FEED_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_passenger_predictions_follow_threshold(spark, small_dir):
    rows = ml_jobs.passenger_test_predictions(spark, small_dir).collect()
    summary = ml_jobs.passenger_survival_model(spark, small_dir).first()
    assert len(rows) == summary.n_test
    assert all(r.prediction == (1 if r.probability > 0.5 else 0) for r in rows)


def test_ship_residuals_match_report(spark, small_dir):
    res = np.array([r.residual for r in ml_jobs.ship_crew_residuals(spark, small_dir).collect()])
    report = ml_jobs.ship_crew_regression(spark, small_dir).first()
    assert len(res) == report.n_test
    assert report.test_rmse == pytest.approx(float(np.sqrt(np.mean(res**2))), rel=1e-9)


def test_new_passengers_are_scored_without_an_outcome(spark, small_dir):
    found = ml_jobs.passenger_new_scores(spark, small_dir).collect()
    assert found
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in found)


def test_stock_forecast_matches_numpy(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/stock_quotes.parquet").where("close is not null and not isnan(close)").select("symbol", "date", "close").distinct().orderBy("symbol", "date").collect()
    series = {}
    for r in rows:
        series.setdefault(r.symbol, []).append((r.date, r.close))
    examples = [(s, [c for _, c in q[k - 4 : k + 1]][::-1], *q[k + 1]) for s, q in series.items() for k in range(4, len(q) - 1)]
    cut = datetime.date(2016, 1, 1)
    x = lambda part: np.array([[*e[1], 1.0] for e in part])
    train = [e for e in examples if e[2] < cut]
    beta, *_ = np.linalg.lstsq(x(train), np.array([e[3] for e in train]), rcond=None)
    got = {r.symbol: r for r in ml_jobs.stock_close_forecast(spark, odd_dir).collect()}
    assert set(got) == {s for s, q in series.items() if len(q) > 4}
    for s, r in got.items():
        q, test = series[s], [e for e in examples if e[0] == s and e[2] >= cut]
        assert (r.last_date, r.last_close) == q[-1]
        assert r.forecast == pytest.approx(float(np.array([*(c for _, c in q[:-6:-1]), 1.0]) @ beta), rel=1e-6)
        errors = [np.sqrt(np.mean((np.array([e[3] for e in test]) - guess) ** 2)) for guess in (x(test) @ beta, x(test)[:, 0])] if test else [None, None]
        assert [r.test_rmse, r.naive_rmse] == pytest.approx(errors, rel=1e-5)


def test_churn_jobs_share_one_model(spark, odd_dir):
    accounts = spark.read.parquet(f"{odd_dir}/accounts.parquet")
    figures = ml_jobs.churn_model_eval(spark, odd_dir).first()
    assert figures.n_train + figures.n_test == accounts.where("churn is not null").count()
    assert 0.5 < figures.test_auc <= 1 and 0.5 < figures.test_accuracy <= 1
    scored = ml_jobs.churn_refit_score_new(spark, odd_dir)
    assert scored.columns == ["names", "company", "location", "onboard_date", "probability", "prediction"]
    assert scored.count() == accounts.where("churn is null").count()
    assert scored.where("prediction <> int(probability > 0.5)").count() == 0
