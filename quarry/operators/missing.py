"""Missing data: drop incomplete or sparse rows, fill with a constant or the column mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def _missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (all columns by default)."""
    cols = list(cols) if cols else df.columns
    keep = None
    for c in cols:
        present = ~_missing(df, c)
        keep = present if keep is None else keep & present
    return df.where(keep)


def drop_sparse(df: DataFrame, min_present: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``min_present`` present (non-null, non-NaN) values among ``cols``."""
    cols = list(cols) if cols else df.columns
    present = sum((F.when(_missing(df, c), 0).otherwise(1) for c in cols), F.lit(0))
    return df.where(present >= min_present)


def fill_constant(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Replace nulls in ``cols`` with ``value``; other values (also empty strings) are unchanged."""
    return df.na.fill(value, subset=list(cols))


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace null or NaN values with the mean of the present values, as doubles (never truncated).

    The means are one aggregation, inlined as scalar subqueries; if a column
    has no present value its nulls stay null.
    """
    out = df
    for c in cols:
        if not isinstance(df.schema[c].dataType, NumericType):
            raise TypeError(f"column {c!r} is not numeric")
        value = F.col(c).cast("double")
        present = F.when(~_missing(df, c), value)
        mean = df.select(F.avg(present)).scalar()
        out = out.withColumn(c, F.when(_missing(df, c), mean).otherwise(value))
    return out
