"""Prepare documents for training: filter, deduplicate, decontaminate, mix and store them as token ids.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  A run that loses executors repeats only their tasks of the current stage.  Null and empty texts are kept, and an empty table
passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import decontamination, mixing, near_duplicates, token_shards, toxicity
from quarry.operators.components import stored
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all documents without copies.

    Of rows that share a ``doc_id`` the one with the first text stays.  Rows without one have no group and all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs, words=5, percent=80)
    rest = docs.join(stored(groups.where("doc_id <> component_id").select("doc_id").distinct()), "doc_id", "left_anti")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    order = Window.partitionBy("doc_id").orderBy("text", *(x for x in docs.columns if x not in ("doc_id", "text")))
    first = rest.join(repeated, "doc_id", "left_semi").withColumn("place", F.row_number().over(order)).where("place = 1")
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that gives every source its target weight throughout."""
    return mixing.mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token shards in the stored order of ``docs``: each document's place in them, and in ``shards`` the folder that holds them."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.row_index").alias("row"))
    return token_shards.token_table(spark, placed, os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY), ["part", "row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``, each to what the one before it stored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
