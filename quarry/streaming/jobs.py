"""Stream sources, windowed counts with a durable change log, publishing and per-batch sinks.

Windowed counts run in update mode under a watermark.  Every micro-batch
writes the rows it changed to its own folder ``batch_id=N`` (overwritten on a
replay), so a restart from the checkpoint neither loses nor repeats counts,
and the current result is the newest row of each key across the change log.
That result is exact for every window, including windows that are still open
when the input ends, which append mode would withhold.

Old batches are merged into one row per key from time to time, so the log stays
in proportion to the keys.  Rankings for readers are published from the same log.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.operators.relational import latest_per_key
from quarry.sources.files import file_system, path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in a folder, as a stream.  A single file is streamed from its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_line_stream(spark: SparkSession, fmt: str = "text", **options) -> DataFrame:
    """Unbounded text lines (column ``value``) from a file folder or another line source."""
    return spark.readStream.format(fmt).options(**options).load()


def stamp_arrival(stream: DataFrame, col: str = "received_at") -> DataFrame:
    """Add the processing time of each micro-batch as ``col``, for sources without an event time."""
    return stream.withColumn(col, F.current_timestamp())


def windowed_counts(
    events: DataFrame, ts: str, key: str, size: str, slide: str | None = None, delay: str = "16 minutes"
) -> DataFrame:
    """Count ``key`` per event-time window; rows later than ``delay`` behind the newest seen may be dropped."""
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    counts = events.withWatermark(ts, delay).groupBy(window.alias("w"), key).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count"
    )


def _trigger_kwargs(trigger: dict | None) -> dict:
    return trigger if trigger is not None else {"availableNow": True}


def start_change_log(
    counts: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    keys: Sequence[str] = (),
    merge_every: int = 50,
    after_batch: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Run an update-mode aggregation, writing each batch's changed rows to ``out_path/batch_id=N``.

    With ``keys`` the log is merged before every ``merge_every``-th batch.  ``after_batch`` gets the changed rows once they are stored.
    """
    made: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if keys and batch_id and batch_id % merge_every == 0:
            merge_change_log(batch.sparkSession, out_path, keys, batch_id, made)
        if batch.isEmpty():
            return
        path = os.path.join(out_path, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        made.append(path)
        if after_batch:
            after_batch(batch.sparkSession.read.parquet(path))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**_trigger_kwargs(trigger)).start()


def _log_folders(spark: SparkSession, out_path: str) -> tuple[str | None, list[str]]:
    """The newest finished merge of a change log, and the batches that it doesn't hold."""
    fs, folder = file_system(spark, out_path)
    if not fs.exists(folder):
        return None, []
    found = [(x.getPath().getName().split("="), x.getPath().toString()) for x in fs.listStatus(folder)]
    merges = sorted((int(name[1]), path) for name, path in found if name[0] == "merged_before" and path_exists(spark, f"{path}/_SUCCESS"))
    first, merged = merges[-1] if merges else (0, None)
    return merged, [path for name, path in found if name[0] == "batch_id" and int(name[1]) >= first]


def _change_log(spark: SparkSession, out_path: str) -> DataFrame | None:
    """All rows of a change log with their ``batch_id``; None for an empty log."""
    merged, batches = _log_folders(spark, out_path)
    parts = [spark.read.parquet(merged)] if merged else []
    if batches:
        parts.append(spark.read.option("basePath", out_path).parquet(*batches).withColumn("batch_id", F.col("batch_id").cast("long")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None


def merge_change_log(spark: SparkSession, out_path: str, keys: Sequence[str], batch_id: int, made: list[str]) -> None:
    """Write the newest row of every key from the batches before ``batch_id`` as one folder, from which readers then go on.

    These batches are committed, so a restart never writes them again.  Of ``made``, the folders written in this run, those that the merge before
    this one already replaced are removed; folders of earlier runs are left alone.
    """
    target = os.path.join(out_path, f"merged_before={batch_id}")
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    replaced, kept = _log_folders(spark, out_path)
    log = _change_log(spark, out_path)
    if log is None:
        return
    latest_per_key(log.where(F.col("batch_id") < batch_id), list(keys), "batch_id").write.mode("overwrite").parquet(target)
    names = {os.path.basename(path) for path in [replaced or "", *kept]}
    for path in [x for x in made if os.path.basename(x) not in names]:
        fs, folder = file_system(spark, path)
        fs.delete(folder, True)
        made.remove(path)
    made.append(target)


def current_counts(spark: SparkSession, out_path: str, keys: Sequence[str], empty_schema: str) -> DataFrame:
    """The newest value of every key in a change log; an empty log gives an empty table of ``empty_schema``."""
    log = _change_log(spark, out_path)
    return spark.createDataFrame([], empty_schema) if log is None else latest_per_key(log, list(keys), "batch_id").drop("batch_id")


def top_per_window(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rank keys in every window by count (ties by key) and keep ranks 1..k."""
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", key, "count")


class PublishedRanking:
    """The newest finished window's top ``k`` of a change log, served as the global temporary view ``table``.

    A window is finished when windows ``delay`` later have been seen, or when the feed has ended.  Every ranking is written to a new
    folder before the view points at it, so readers polling ``SELECT * FROM global_temp.<table>`` see whole
    rankings.  After a restart the view shows the last ranking at once; before the first one it is empty.
    """

    def __init__(self, spark: SparkSession, log_path: str, key: str, table: str, out_path: str, k: int = 10, delay: str = "16 minutes"):
        self.spark, self.log_path, self.key, self.table, self.out_path, self.k, self.delay = spark, log_path, key, table, out_path, k, delay
        self.schema = f"window_start timestamp, window_end timestamp, rank int, {key} string, count bigint"
        self.window = None
        fs, folder = file_system(spark, out_path)
        names = [x.getPath().toString() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        finished = sorted(x for x in names if path_exists(spark, f"{x}/_SUCCESS"))
        self._serve(finished[-1] if finished else None)

    def _serve(self, path: str | None) -> None:
        ranking = self.spark.read.schema(self.schema).parquet(path) if path else self.spark.createDataFrame([], self.schema)
        ranking.createOrReplaceGlobalTempView(self.table)
        if path:
            self.window = ranking.agg(F.max("window_start")).first()[0]

    def _publish(self, finished: Column) -> None:
        counts = current_counts(self.spark, self.log_path, ["window_start", self.key], self.schema.replace("rank int, ", "")).where(finished)
        newest = counts.agg(F.max("window_start")).first()[0]
        if newest is not None:
            path = os.path.join(self.out_path, f"published-{time.time_ns():020d}")
            top_per_window(counts.where(F.col("window_start") == newest), self.key, self.k).coalesce(1).write.parquet(path)
            self._serve(path)

    def after_batch(self, changed: DataFrame) -> None:
        """Publish the newest window that no row can reach any more, if it is newer than the published one."""
        seen = changed.agg(F.max("window_start")).first()[0]
        limit = F.lit(seen) - F.expr(f"INTERVAL {self.delay}")
        self._publish((F.col("window_end") <= limit) & (F.lit(True) if self.window is None else F.col("window_start") > F.lit(self.window)))

    def close(self) -> DataFrame:
        """The feed has ended: publish its newest window and return the ranking."""
        self._publish(F.lit(True) if self.window is None else F.col("window_start") >= F.lit(self.window))
        return self.spark.table(f"global_temp.{self.table}")


# CSV settings for batch folders: microsecond timestamps with offset, and nulls written as \N so
# that they stay apart from empty strings (written as "").
CSV_BATCH_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def start_batch_files(
    records: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    strict: bool = False,
    bad_col: str = "bad",
    fmt: str = "csv",
) -> StreamingQuery:
    """Write each non-empty micro-batch as its own folder ``batch_id=N`` (a replay overwrites it).

    With ``strict`` a batch holding a flagged record fails instead of being written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if strict and not batch.where(F.col(bad_col)).isEmpty():
            raise ValueError(f"batch {batch_id} holds records that do not parse")
        writer = batch.write.mode("overwrite")
        if fmt == "csv":
            writer = writer.options(**CSV_BATCH_OPTIONS)
        writer.format(fmt).save(os.path.join(out_path, f"batch_id={batch_id}"))

    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**_trigger_kwargs(trigger)).start()


def run_stream(queries: StreamingQuery | Sequence[StreamingQuery], timeout: float | None = None) -> bool:
    """Wait until all queries have finished, or for ``timeout`` seconds in all, then stop any still running.

    Returns whether they finished, that is, whether their output covers the whole input.  A failure inside a query is raised here.
    """
    qs = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    deadline = None if timeout is None else time.monotonic() + timeout
    finished = True
    try:
        for q in qs:
            if deadline is None:
                q.awaitTermination()
            else:
                finished &= q.awaitTermination(max(0.001, deadline - time.monotonic()))
    finally:
        for q in qs:
            if q.isActive:
                q.stop()
    for q in qs:
        err = q.exception()
        if err is not None:
            raise err
    return finished


def drain(queries: StreamingQuery | Sequence[StreamingQuery], timeout: float | None = None) -> None:
    """Run the queries to the end of their input; a ``timeout`` that comes first is an error, since results would be incomplete."""
    if not run_stream(queries, timeout):
        raise TimeoutError(f"the stream had input left after {timeout} seconds; a restart with the same state continues it")


def stream_records(lines: DataFrame, names: Sequence[str], col: str = "value") -> DataFrame:
    """Turn arriving comma-separated lines into typed numeric columns plus a ``bad`` flag (batch or stream)."""
    from quarry.functions.parse import csv_fields

    fields, bad = csv_fields(F.col(col), list(names))
    return lines.select("*", *fields, bad)
