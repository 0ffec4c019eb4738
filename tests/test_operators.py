import pytest
from pyspark.sql import functions as F

from quarry.operators import ml, relational, stats, text
from quarry.plans import ml_jobs
from quarry.streaming.jobs import stream_records


def test_split_tokens_keeps_empty_pieces_and_escapes(spark):
    df = spark.createDataFrame([("a.b..c",), ("x",)], "v string")
    assert [r.token for r in text.split_tokens(df, "v", ".").collect()] == ["a", "b", "", "c", "x"]


def test_token_characters(spark):
    df = spark.createDataFrame([("ab",), ("",)], "v string")
    assert [r.character for r in text.token_characters(df, "v").collect()] == ["a", "b"]


def test_item_and_map_expansion(spark):
    df = spark.createDataFrame([(1, "X"), (2, None)], "id long, c string")
    rows = relational.expand_item_and_map(df, "c", keep=["id"]).orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.item, r.entry) for r in rows] == [
        (1, 0, "X", None), (1, 1, None, {"X": 1}), (2, 0, None, None), (2, 1, None, None)
    ]


def test_latest_per_key_and_snapshot(spark):
    df = spark.createDataFrame([("a", 1, 0.1), ("a", 3, 0.3), ("b", 2, 0.2)], "k string, it long, v double")
    assert sorted((r.k, r.it, r.v) for r in relational.latest_per_key(df, ["k"], "it").collect()) == [("a", 3, 0.3), ("b", 2, 0.2)]
    assert [r.k for r in relational.latest_snapshot(df, "it").collect()] == ["a"]


def test_top_k_with_tie_break(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", 3)], "w string, n long")
    got = [(r.position, r.w) for r in text.top_k(df, [F.desc("n"), F.asc("w")], 3).collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
    grouped = df.withColumn("g", F.lit(1))
    assert text.top_k(grouped, [F.desc("n"), F.asc("w")], 2, by=["g"]).count() == 2


def test_pair_histograms_constant_column_and_caps(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (5.0, None)], "a double, b double")
    cells = {(r.col_a, r.col_b, r.bin_a, r.bin_b): r["count"] for r in stats.pair_histograms(df, ["a", "b"], 10).collect()}
    assert cells[("a", "a", 1, 1)] == 1 and cells[("a", "a", 10, 10)] == 1 and cells[("a", "a", 6, 6)] == 1
    assert cells[("b", "b", 1, 1)] == 2
    assert sum(v for (a, b, *_), v in cells.items() if (a, b) == ("a", "b")) == 2


def test_refit_and_score_keeps_columns(spark, small_dir):
    accounts = spark.read.parquet(f"{small_dir}/accounts.parquet")
    known, new = accounts.where("churn IS NOT NULL"), accounts.where("churn IS NULL")
    scored = ml.refit_and_score(known, new, ml_jobs.CHURN_FEATURES, "churn")
    assert set(accounts.columns) <= set(scored.columns)
    assert scored.count() == new.count()
    assert all(0.0 <= r.probability <= 1.0 for r in scored.collect())


def test_classifier_pipeline_drops_incomplete_rows(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/passengers.parquet")
    model = ml.fit_classifier_pipeline(rows, ["sex", "embarked"], ["pclass", "age", "sibsp", "parch", "fare"], "survived")
    results = ml.classification_results(model, rows, "survived")
    complete = ml_jobs.passenger_complete_rows(spark, small_dir).count()
    assert results.count() == complete


def test_regression_metrics_and_predict(spark, small_dir):
    rows = ml_jobs.spend_usable_rows(spark, small_dir)
    model = ml.fit_linear(rows, ml_jobs.SPEND_FEATURES, ml_jobs.SPEND_LABEL)
    m = ml.regression_metrics(model, rows, ml_jobs.SPEND_LABEL).first()
    assert m.r2 == pytest.approx(model.stages[-1].summary.r2, rel=1e-9)
    assert "predictions" in ml.predict(model, rows).columns


def test_stream_records_on_batch(spark):
    df = spark.createDataFrame([("1,2",), ("1,x",), ("3,4",)], "value string")
    got = [(r.a, r.b, r.bad) for r in stream_records(df, ["a", "b"]).collect()]
    assert got == [(1.0, 2.0, False), (None, None, True), (3.0, 4.0, False)]
