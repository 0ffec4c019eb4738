"""Text, CSV and LIBSVM files, and the frequency-report writers.

All writers are distributed: each task writes its own part files, nothing is
gathered on the driver.  Writers fail when the target exists unless ``mode``
says otherwise, as Spark's writers do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Readers: an unquoted empty field is null and a quoted empty field ("") is an empty string.
# Spark's default null marker is the empty string, which would merge the two, so the readers
# name a marker that text never holds (the NUL character).
_CSV_READ = {"header": True, "escape": '"', "nullValue": "\u0000"}


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` in its form."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name."""
    fs, jpath = file_system(spark, source)
    if not fs.rename(jpath, file_system(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def read_lines(spark: SparkSession, path: str, *, whole_path_column: str | None = None) -> DataFrame:
    """One row per text line (column ``value``); blank lines are kept.

    With ``whole_path_column`` the source file of each line is added, so one
    read can cover a folder of many files and later jobs can group by file.
    """
    df = spark.read.text(path)
    if whole_path_column:
        df = df.withColumn(whole_path_column, F.input_file_name())
    return df


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headed CSV; the header names the columns and every column is a string.

    In all CSV readers ``multi_line`` allows line breaks inside quotes; each file is then read by a single task.
    """
    return spark.read.options(**_CSV_READ, multiLine=multi_line).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headed CSV with column types inferred from the values (an extra pass over the data)."""
    return spark.read.options(**_CSV_READ, multiLine=multi_line).option("inferSchema", True).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """Headed CSV under a declared schema, applied by column position; the header line is skipped."""
    return spark.read.schema(schema).options(**_CSV_READ).option("enforceSchema", True).option("multiLine", multi_line).csv(path)


def read_libsvm_dense(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM examples as ``(label double, features array<double>)`` with all ``num_features`` slots filled."""
    from pyspark.ml.functions import vector_to_array

    df = read_libsvm(spark, path, num_features)
    return df.select("label", vector_to_array("features").alias("features"))


def write_libsvm(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``(label, features vector)`` rows as LIBSVM text, indices from 1."""
    df.select("label", "features").write.mode(mode).format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled examples as ``(label double, features vector)``.

    Giving ``num_features`` avoids the extra pass that finds the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_csv(df: DataFrame, path: str, *, header: bool = False, mode: str = "error") -> None:
    """A folder of CSV part files; fails if the folder exists unless ``mode`` allows it.

    Nulls become empty fields, empty strings become ``""``, fields with commas
    or quotes are quoted with doubled quotes, and surrounding spaces are kept.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(
    df: DataFrame,
    col: str,
    path: str,
    *,
    order_by: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write one text line per row.

    With ``order_by`` the rows are range-partitioned and sorted, so the part files
    read in name order give the lines in order, and one large file is still
    split over many tasks.  ``partition_by`` gives one folder per key (for
    example one per source file).
    """
    cols = [*partition_by, col]
    out = df.select(*cols)
    if order_by:
        keys = [*partition_by, *order_by]
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*cols)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def _report_columns(stats: DataFrame, key: str) -> list[Column]:
    return [
        F.col(key),
        F.col("percentage"),
        F.col("occurrences"),
        F.col("representations"),
    ]


def write_frequency_csv(
    stats: DataFrame,
    path: str,
    *,
    key: str = "word",
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """The frequency report as headed CSV: key, percentage, occurrences, spellings joined by commas.

    Values with commas, quotes or backslashes are quoted with ``"`` escaping, so
    a lone backslash letter survives the round trip.
    """
    out = stats.select(*partition_by, *_report_columns(stats, key))
    writer = (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_frequency_json(
    stats: DataFrame,
    path: str,
    *,
    key: str = "word",
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """The same report as JSON lines, one record per key."""
    out = stats.select(*partition_by, *_report_columns(stats, key))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
