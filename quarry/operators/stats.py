"""Aggregations and descriptive statistics.

Everything here is a hash aggregation that Spark splits into a partial
(map-side) and a final step, so a hot key is combined on each task before the
shuffle.  Multi-column statistics are computed in one pass with one
``agg`` and then unpivoted with ``inline``, never with one job per column.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def global_aggregate(df: DataFrame, spec: Mapping[str, Column]) -> DataFrame:
    """Whole-table aggregates: ``{output_name: aggregate column}``."""
    return df.agg(*[agg.alias(name) for name, agg in spec.items()])


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Typed count, mean, sample stddev, min and max per column: one pass, one row per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    return df.agg(F.array(*aggs).alias("__stats")).select(F.inline("__stats"))


def pair_correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are present; null for fewer than two rows or a constant side.

    ``covar_samp`` and ``stddev_samp`` are computed on the jointly present rows
    and divided with ``try_divide``, so a constant column gives null instead
    of failing under ANSI mode.  The result is clamped to [-1, 1].
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # greatest/least skip nulls, so the clamp applies only to a present value.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation(df: DataFrame, a: str, b: str, name: str = "r") -> DataFrame:
    return df.agg(pair_correlation(F.col(a), F.col(b)).alias(name))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair, diagonal included, from one aggregation.

    Each unordered pair is computed once and emitted both ways, so the matrix is
    exactly symmetric; the diagonal is 1 wherever the column varies.
    """
    entries = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == b:
                x = F.col(a).cast("double")
                r = F.when(F.try_divide(F.stddev_samp(x), F.stddev_samp(x)).isNotNull(), F.lit(1.0))
            else:
                r = pair_correlation(F.col(a), F.col(b))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
            if a != b:
                entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return df.agg(F.array(*entries).alias("__m")).select(F.inline("__m"))


def pair_histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts for each column and each pair of columns (``col_a`` not after ``col_b``).

    bin(x) = floor((x - lo) / (hi - lo) * bins) + 1, capped at ``bins``; a
    constant column puts every value in bin 1.  The bounds come from one
    aggregate, inlined as scalar subqueries; every row is then binned once and
    exploded into its pair cells, and the cells are counted with map-side
    combine, so the shuffle carries at most ``bins``² cells per pair and task.
    """
    limits = [F.min(c).cast("double").alias(f"{c}__lo") for c in cols] + [
        F.max(c).cast("double").alias(f"{c}__hi") for c in cols
    ]
    bounds = df.agg(F.struct(*limits)).scalar()
    binned = []
    for c in cols:
        lo, hi = bounds.getField(f"{c}__lo"), bounds.getField(f"{c}__hi")
        x = F.col(c).cast("double")
        raw = F.floor(F.try_divide(x - lo, hi - lo) * bins) + 1
        b = F.when(x.isNotNull(), F.least(F.coalesce(raw, F.lit(1)), F.lit(bins)).cast("int"))
        binned.append(b.alias(c))
    rows = df.select(*binned)
    cells = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
        for a, b in itertools.combinations_with_replacement(cols, 2)
    ]
    exploded = rows.select(F.inline(F.array(*cells))).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return exploded.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks); rank error about 1/accuracy."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    per_col = []
    for c in cols:
        q = F.percentile_approx(F.col(c).cast("double"), probs, accuracy)
        per_col.append(
            F.arrays_zip(
                F.array_repeat(F.lit(c), len(probabilities)).alias("column"),
                probs.alias("quantile"),
                F.coalesce(q, F.array_repeat(F.lit(None).cast("double"), len(probabilities))).alias("value"),
            )
        )
    return df.agg(F.flatten(F.array(*per_col)).alias("__q")).select(F.inline("__q"))


def format_decimal(df: DataFrame, col: str, places: int = 2, name: str | None = None) -> DataFrame:
    """Add a display string: rounded half-even to ``places`` decimals, with thousands separators."""
    return df.withColumn(name or f"{col}_text", F.format_number(F.bround(F.col(col), places), places))


def date_parts(df: DataFrame, col: str, parts: Sequence[str] = ("day_of_month", "month", "year", "day_of_year", "week_of_year")) -> DataFrame:
    """Add calendar parts of a date or timestamp column; ``week_of_year`` is the ISO 8601 week."""
    makers = {
        "day_of_month": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "day_of_year": F.dayofyear,
        "week_of_year": F.weekofyear,
        "hour": F.hour,
    }
    return df.withColumns({p: makers[p](F.col(col)) for p in parts})


def yearly_mean(df: DataFrame, date_col: str, value_col: str, by: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Mean of ``value_col`` per calendar year of ``date_col`` (and per ``by`` keys)."""
    return df.groupBy(*by, F.year(date_col).alias("year")).agg(F.avg(value_col).alias(name or f"avg_{value_col}"))
