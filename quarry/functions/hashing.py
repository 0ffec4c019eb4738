"""Repeatable hash buckets for sampling and splitting.

A row's bucket is the first eight hexadecimal digits of the MD5 of the UTF-8
string ``'<seed>:<key>'``, read as an unsigned 32-bit integer.  It depends only
on the key, never on partitioning or row order, so samples and splits are the
same on every run and every cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 2**32


def md5_bucket(key: Column, seed: int = 42) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def in_fraction(key: Column, fraction: float, seed: int = 42) -> Column:
    """True for keys whose bucket falls below ``fraction`` of the bucket range."""
    return md5_bucket(key, seed) < F.lit(fraction * BUCKETS)


def composite_key(*cols: Column | str, sep: str = "|") -> Column:
    """Join several key columns into one string key (numbers in decimal)."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(sep, *parts) if len(parts) > 1 else parts[0]
