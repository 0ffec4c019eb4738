"""Projections, filters, set operations, sorts, samples and keyed lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import in_fraction, md5_bucket


def _cond(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def filter_all(df: DataFrame, conditions: Sequence[Column | str]) -> DataFrame:
    """Keep rows where every condition is true (one conjunction, pushed to the scan)."""
    combined = None
    for c in conditions:
        combined = _cond(c) if combined is None else combined & _cond(c)
    return df if combined is None else df.where(combined)


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` (case-sensitive); nulls are dropped."""
    return df.where(F.col(col).contains(needle))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows where the Java regular expression matches anywhere in ``col``."""
    return df.where(F.col(col).rlike(pattern))


def filter_multiples(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose ``col`` is divisible by ``n`` (``pmod`` is exact for negative and large values)."""
    return df.where(F.pmod(F.col(col), F.lit(n)) == 0)


def expand_item_and_map(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One-to-many map: each value becomes an item row (pos 0) and a one-entry map row ``{value: 1}`` (pos 1).

    The two shapes are fields of one struct, each null where it does not apply;
    a null value gives a null map (a map key cannot be null).
    """
    entry_type = "map<string,int>"
    variants = F.array(
        F.struct(F.col(col).cast("string").alias("item"), F.lit(None).cast(entry_type).alias("entry")),
        F.struct(
            F.lit(None).cast("string").alias("item"),
            F.when(F.col(col).isNotNull(), F.create_map(F.col(col).cast("string"), F.lit(1))).alias("entry"),
        ),
    )
    return df.select(*keep, F.posexplode(variants).alias("pos", "v")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "v.item", "v.entry"
    )


def sql_query(spark: SparkSession, text: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run the SQL text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append by position, keeping duplicates and the left side's names."""
    return a.union(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both inputs, each once."""
    return a.intersect(b.distinct())


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row 1, 2, ... in a global ``order`` without a single-partition window.

    The rows are range-partitioned and sorted; each task numbers its own rows,
    and a small table of per-partition row counts (one row per partition)
    gives each partition its offset.  The sorted rows are materialised once
    through a reliable checkpoint so both passes see the same partitions.
    """
    spark = df.sparkSession
    from quarry.session import checkpoint_root

    checkpoint_root(spark)
    ordered = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
    )
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = ordered.join(F.broadcast(offsets.select("__part", "__offset", "__first")), "__part")
    pos = (F.col("__offset") + F.col("__row") - F.col("__first") + 1).cast("long")
    return numbered.withColumn(name, pos).drop("__part", "__row", "__offset", "__first")


def sample_by_key(df: DataFrame, key: Column, fraction: float, seed: int = 42) -> DataFrame:
    """Repeatable sample: keep rows whose MD5 bucket of ``seed:key`` is below ``fraction``."""
    return df.where(in_fraction(key, fraction, seed))


def split_label(key: Column, train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' when the key's bucket is below ``train_fraction``, else 'test'."""
    return F.when(in_fraction(key, train_fraction, seed), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: Column, train_fraction: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts that cover the input; equal keys fall together."""
    flag = in_fraction(key, train_fraction, seed)
    return df.where(F.coalesce(flag, F.lit(False))), df.where(~F.coalesce(flag, F.lit(False)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the highest ``order_col`` per key, as one aggregation (``max_by``) with map-side combine."""
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("__row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others])


def latest_snapshot(df: DataFrame, order_col: str) -> DataFrame:
    """All rows at the table-wide highest ``order_col`` (a scalar subquery, no global window)."""
    top = df.select(F.max(order_col)).scalar()
    return df.where(F.col(order_col) == top)


def with_earlier(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, n: int, name: str = "earlier") -> tuple[DataFrame, list[str]]:
    """Add the values of the ``n`` rows before each row within ``keys``, nearest first, as ``name_1`` ... ``name_n``; null where there are fewer."""
    order = Window.partitionBy(*keys).orderBy(order_col)
    names = [f"{name}_{k}" for k in range(1, n + 1)]
    return df.withColumns({x: F.lag(value_col, k).over(order) for k, x in enumerate(names, 1)}), names


__all__ = [
    "expand_item_and_map",
    "filter_all",
    "filter_contains",
    "filter_multiples",
    "filter_regex",
    "intersect_distinct",
    "latest_per_key",
    "latest_snapshot",
    "md5_bucket",
    "sample_by_key",
    "split_label",
    "sql_query",
    "train_test_split",
    "union_all",
    "with_earlier",
    "with_global_position",
]
