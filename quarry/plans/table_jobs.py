"""Table analytics over ``stock_quotes``, ``deals``, ``ships`` and ``spend_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import missing, relational, stats
from quarry.sources.tables import read_table

SPEND_COLUMNS = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership", "yearly_amount_spent"]

DEALS_OVER_300_SQL = (
    "SELECT company, COUNT(*) AS n, SUM(sales) AS total FROM deals WHERE sales > 300 GROUP BY company"
)


def stock_yearly_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean close per symbol and calendar year."""
    q = read_table(spark, data_dir, "stock_quotes")
    return stats.yearly_mean(q, "date", "close", by=["symbol"], name="avg_close")


def stock_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month, month, year, day of year and ISO week of each quote's date."""
    q = read_table(spark, data_dir, "stock_quotes").select("symbol", "date")
    return stats.date_parts(q, "date")


def stock_price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with close below 500 and open above 100 (pushed down to the Parquet scan)."""
    q = read_table(spark, data_dir, "stock_quotes")
    return relational.filter_all(q, [F.col("close") < 500, F.col("open") > 100]).select("symbol", "date", "open", "close")


def stock_ranked_by_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote numbered in a global order by close (highest first, nulls last), then symbol and date."""
    q = read_table(spark, data_dir, "stock_quotes").select("symbol", "date", "close")
    order = [F.desc_nulls_last("close"), F.asc("symbol"), F.asc("date")]
    return relational.with_global_position(q, order).select("position", "symbol", "date", "close")


def sql_view_query(spark: SparkSession, data_dir: str, text: str = DEALS_OVER_300_SQL) -> DataFrame:
    """Register ``deals`` as a view and run a SQL question over it."""
    return relational.sql_query(spark, text, {"deals": read_table(spark, data_dir, "deals")})


def item_pair_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal's company as a plain item row and as a one-entry map row."""
    deals = read_table(spark, data_dir, "deals")
    return relational.expand_item_and_map(deals, "company", keep=["deal_id"])


def company_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal count, total and mean sales per company as stored."""
    deals = read_table(spark, data_dir, "deals")
    return deals.groupBy("company").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("sales").alias("total_sales"), F.avg("sales").alias("mean_sales")
    )


def sales_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table sales total, mean, maximum and sample deviation, the deviation also as display text."""
    deals = read_table(spark, data_dir, "deals")
    out = stats.global_aggregate(
        deals,
        {
            "total_sales": F.sum("sales"),
            "mean_sales": F.avg("sales"),
            "max_sales": F.max("sales"),
            "stddev_sales": F.stddev_samp("sales"),
        },
    )
    return stats.format_decimal(out, "stddev_sales", 2, name="stddev_text")


def deals_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals without a missing value in any column."""
    return missing.drop_incomplete(read_table(spark, data_dir, "deals"))


def deals_drop_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with at least two present values among company, person and sales."""
    return missing.drop_sparse(read_table(spark, data_dir, "deals"), 2, ["company", "person", "sales"])


def deals_fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """A missing person becomes 'No Name'."""
    return missing.fill_constant(read_table(spark, data_dir, "deals"), "No Name", ["person"])


def deals_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sales become the mean of the present sales."""
    return missing.fill_mean(read_table(spark, data_dir, "deals"), ["sales"])


def ship_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ships per cruise line, numbered from the largest line (ties by name)."""
    ships = read_table(spark, data_dir, "ships")
    counts = stats.group_count(ships, ["cruise_line"], "ships")
    placed = relational.with_global_position(counts, [F.desc("ships"), F.asc("cruise_line")])
    return placed.select("position", "cruise_line", "ships")


def ship_crew_passenger_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of crew with passengers and with cabins."""
    ships = read_table(spark, data_dir, "ships")
    return ships.agg(
        stats.pair_correlation(F.col("crew"), F.col("passengers")).alias("r_crew_passengers"),
        stats.pair_correlation(F.col("crew"), F.col("cabins")).alias("r_crew_cabins"),
    )


def spend_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each spend column."""
    return stats.describe_columns(read_table(spark, data_dir, "spend_history"), SPEND_COLUMNS)


def spend_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of spend columns."""
    return stats.correlation_matrix(read_table(spark, data_dir, "spend_history"), SPEND_COLUMNS)


def spend_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per spend column and per pair of columns."""
    return stats.pair_histograms(read_table(spark, data_dir, "spend_history"), SPEND_COLUMNS, 10)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each spend column."""
    return stats.approx_quantiles(read_table(spark, data_dir, "spend_history"), SPEND_COLUMNS)


# The same results in SQL, as an independent check.
STOCK_YEARLY_MEAN_CLOSE_SQL = (
    "SELECT symbol, year(date)::INTEGER AS year, avg(close) AS avg_close FROM stock_quotes GROUP BY ALL"
)

STOCK_DATE_PARTS_SQL = """
SELECT symbol, date, dayofmonth(date)::INTEGER AS day_of_month, month(date)::INTEGER AS month,
       year(date)::INTEGER AS year, dayofyear(date)::INTEGER AS day_of_year, weekofyear(date)::INTEGER AS week_of_year
FROM stock_quotes
"""

STOCK_PRICE_FILTER_SQL = "SELECT symbol, date, open, close FROM stock_quotes WHERE close < 500 AND open > 100"

STOCK_RANKED_BY_CLOSE_SQL = """
SELECT (row_number() OVER (ORDER BY close DESC NULLS LAST, symbol, date))::BIGINT AS position, symbol, date, close
FROM stock_quotes
"""

SQL_VIEW_QUERY_SQL = DEALS_OVER_300_SQL.replace("COUNT(*)", "COUNT(*)::BIGINT")

ITEM_PAIR_EXPANSION_SQL = """
SELECT deal_id, 0 AS pos, company AS item, NULL::MAP(VARCHAR, INTEGER) AS entry FROM deals
UNION ALL
SELECT deal_id, 1 AS pos, NULL AS item, MAP([company], [1]) AS entry FROM deals
"""

COMPANY_SALES_SUMMARY_SQL = """
SELECT company, count(*)::BIGINT AS deals, sum(sales) AS total_sales, avg(sales) AS mean_sales FROM deals GROUP BY company
"""

SALES_OVERALL_STATS_SQL = """
SELECT sum(sales) AS total_sales, avg(sales) AS mean_sales, max(sales) AS max_sales, stddev_samp(sales) AS stddev_sales,
       format('{:,.2f}', round_even(stddev_samp(sales), 2)) AS stddev_text
FROM deals
"""

DEALS_DROP_INCOMPLETE_SQL = """
SELECT * FROM deals WHERE deal_id IS NOT NULL AND company IS NOT NULL AND person IS NOT NULL
  AND sales IS NOT NULL AND NOT isnan(sales)
"""

DEALS_DROP_SPARSE_SQL = """
SELECT * FROM deals
WHERE (company IS NOT NULL)::INT + (person IS NOT NULL)::INT + (sales IS NOT NULL AND NOT isnan(sales))::INT >= 2
"""

DEALS_FILL_CONSTANT_SQL = "SELECT deal_id, company, coalesce(person, 'No Name') AS person, sales FROM deals"

DEALS_FILL_MEAN_SQL = """
SELECT deal_id, company, person,
       CASE WHEN sales IS NULL OR isnan(sales)
            THEN (SELECT avg(sales) FROM deals WHERE sales IS NOT NULL AND NOT isnan(sales)) ELSE sales END AS sales
FROM deals
"""

SHIP_LINE_COUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, cruise_line))::BIGINT AS position, cruise_line,
       count(*)::BIGINT AS ships
FROM ships GROUP BY cruise_line
"""

SHIP_CREW_PASSENGER_CORR_SQL = """
SELECT corr(crew, passengers) AS r_crew_passengers, corr(crew, cabins) AS r_crew_cabins FROM ships
"""

SPEND_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM spend_history"
    for c in SPEND_COLUMNS
)

SPEND_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + ("CASE WHEN stddev_samp({0}) > 0 THEN 1.0 END".format(a) if a == b else f"corr({a}, {b})")
    + " AS r FROM spend_history"
    for a in SPEND_COLUMNS
    for b in SPEND_COLUMNS
)


def _bin_sql(c: str) -> str:
    lo, hi = f"(SELECT min({c}) FROM spend_history)", f"(SELECT max({c}) FROM spend_history)"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 "
        f"ELSE least(floor(({c} - {lo}) / ({hi} - {lo}) * 10) + 1, 10)::INTEGER END"
    )


SPEND_PAIR_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_bin_sql(a)} AS bin_a, {_bin_sql(b)} AS bin_b, count(*)::BIGINT AS count "
    f"FROM spend_history WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 3, 4"
    for i, a in enumerate(SPEND_COLUMNS)
    for b in SPEND_COLUMNS[i:]
)
