"""Named Parquet tables inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan through Catalyst, so
    callers select only what they need after this call.
    """
    return spark.read.parquet(table_path(root, name))
