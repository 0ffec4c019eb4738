import pytest
from pyspark.sql import functions as F

from quarry.operators import missing, relational, stats
from quarry.plans import table_jobs
from tests.helpers import assert_same_as_sql

SALES = [
    ("GOOG", "Sam", 200.0), ("GOOG", "Charlie", 120.0), ("GOOG", "Frank", 340.0),
    ("MSFT", "Tina", 600.0), ("MSFT", "Amy", 124.0), ("MSFT", "Vanessa", 243.0),
    ("FB", "Carl", 870.0), ("FB", "Sarah", 350.0),
    ("APPL", "John", 250.0), ("APPL", "Linda", 130.0), ("APPL", "Mike", 750.0), ("APPL", " Chris", 350.0),
]


def test_sales_summary_golden(spark):
    df = spark.createDataFrame(SALES, "company string, person string, sales double")
    got = {
        r.company: (r.n, r.total, r.mean)
        for r in df.groupBy("company").agg(F.count("*").alias("n"), F.sum("sales").alias("total"), F.avg("sales").alias("mean")).collect()
    }
    assert got["APPL"] == (4, 1480.0, 370.0)
    assert got["FB"] == (2, 1220.0, 610.0)
    assert got["GOOG"] == (3, 660.0, 220.0)
    assert got["MSFT"][0:2] == (3, 967.0) and got["MSFT"][2] == pytest.approx(322.33, abs=0.01)
    row = stats.global_aggregate(df, {"s": F.sum("sales"), "m": F.avg("sales"), "sd": F.stddev_samp("sales")}).first()
    assert row.s == 4327.0 and row.m == pytest.approx(360.58, abs=0.01)
    assert df.select(F.format_number(F.bround(F.stddev_samp("sales"), 2), 2)).first()[0] == "250.09"


def test_missing_data_golden(spark):
    df = spark.createDataFrame(
        [("emp1", "John", None), ("emp2", None, None), ("emp3", None, 345.0), ("emp4", "Cindy", 456.0)],
        "id string, name string, sales double",
    )
    assert [r.id for r in missing.drop_incomplete(df).collect()] == ["emp4"]
    assert sorted(r.id for r in missing.drop_sparse(df, 2).collect()) == ["emp1", "emp3", "emp4"]
    filled = {r.id: r.sales for r in missing.fill_mean(df, ["sales"]).collect()}
    assert filled == {"emp1": 400.5, "emp2": 400.5, "emp3": 345.0, "emp4": 456.0}
    named = {r.id: r.name for r in missing.fill_constant(df, "No Name", ["name"]).collect()}
    assert named["emp2"] == "No Name" and named["emp1"] == "John"


def test_fill_mean_widens_integers_and_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, 4.0)], "a int, b double")
    out = missing.fill_mean(df, ["a", "b"]).collect()
    assert [r.a for r in out] == [1.0, 2.0, 1.5]
    assert [r.b for r in out] == [1.0, 2.5, 4.0]


def test_integers_even_and_intersection(spark):
    nums = spark.range(1, 11).withColumnRenamed("id", "n")
    assert [r.n for r in relational.filter_multiples(nums, "n", 2).orderBy("n").collect()] == [2, 4, 6, 8, 10]
    a, b = spark.range(1, 20), spark.range(5, 10)
    assert sorted(r.id for r in relational.intersect_distinct(a, b).collect()) == [5, 6, 7, 8, 9]
    neg = spark.createDataFrame([(-4,), (-3,), (2**62,)], "n long")
    assert sorted(r.n for r in relational.filter_multiples(neg, "n", 2).collect()) == [-4, 2**62]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    m = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "b")] is None and m[("b", "a")] is None and m[("a", "a")] == 1.0 and m[("b", "b")] is None


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    placed = relational.with_global_position(df, [F.desc("v")]).collect()
    assert sorted(r.position for r in placed) == list(range(1, 1001))
    assert all(r.v == 1000 - r.position for r in placed)


def test_quantiles_within_rank_error(spark):
    df = spark.range(0, 10001).select(F.col("id").cast("double").alias("x"))
    got = {r.quantile: r.value for r in stats.approx_quantiles(df, ["x"]).collect()}
    for q, v in got.items():
        assert abs(v - q * 10000) <= 0.01 * 10001


def test_split_is_disjoint_and_covering(spark):
    df = spark.range(0, 2000).select(F.concat(F.lit("k"), F.col("id")).alias("k"))
    train, test = relational.train_test_split(df, F.col("k"), 0.7)
    assert train.count() + test.count() == 2000
    assert train.join(test, "k").count() == 0
    assert 0.65 < train.count() / 2000 < 0.75


CASES = [
    (table_jobs.stock_yearly_mean_close, table_jobs.STOCK_YEARLY_MEAN_CLOSE_SQL),
    (table_jobs.stock_date_parts, table_jobs.STOCK_DATE_PARTS_SQL),
    (table_jobs.stock_price_filter, table_jobs.STOCK_PRICE_FILTER_SQL),
    (table_jobs.stock_ranked_by_close, table_jobs.STOCK_RANKED_BY_CLOSE_SQL),
    (table_jobs.sql_view_query, table_jobs.SQL_VIEW_QUERY_SQL),
    (table_jobs.item_pair_expansion, table_jobs.ITEM_PAIR_EXPANSION_SQL),
    (table_jobs.company_sales_summary, table_jobs.COMPANY_SALES_SUMMARY_SQL),
    (table_jobs.sales_overall_stats, table_jobs.SALES_OVERALL_STATS_SQL),
    (table_jobs.deals_drop_incomplete, table_jobs.DEALS_DROP_INCOMPLETE_SQL),
    (table_jobs.deals_drop_sparse, table_jobs.DEALS_DROP_SPARSE_SQL),
    (table_jobs.deals_fill_constant, table_jobs.DEALS_FILL_CONSTANT_SQL),
    (table_jobs.deals_fill_mean, table_jobs.DEALS_FILL_MEAN_SQL),
    (table_jobs.ship_line_counts, table_jobs.SHIP_LINE_COUNTS_SQL),
    (table_jobs.ship_crew_passenger_corr, table_jobs.SHIP_CREW_PASSENGER_CORR_SQL),
    (table_jobs.spend_describe, table_jobs.SPEND_DESCRIBE_SQL),
    (table_jobs.spend_correlation_matrix, table_jobs.SPEND_CORRELATION_MATRIX_SQL),
    (table_jobs.spend_pair_histograms, table_jobs.SPEND_PAIR_HISTOGRAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)
