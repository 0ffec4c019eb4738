import os

from pyspark.sql import functions as F

from quarry.sources import files


def test_write_lines_keeps_line_order_across_parts(spark, scratch):
    rows = [("big", i, f"line {i}") for i in range(2000)] + [("small", i, f"s{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "doc string, n long, value string").repartition(7)
    out = os.path.join(scratch, "out")
    # Keep the range partitions apart so one file really spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_lines(df, "value", out, order_by=["n"], partition_by=["doc"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = os.path.join(out, "doc=big")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    text = [line.rstrip("\n") for p in parts for line in open(os.path.join(folder, p))]
    assert text == [f"line {i}" for i in range(2000)]
    assert len(parts) > 1


def test_csv_round_trip_keeps_spaces_quotes_and_nulls(spark, scratch):
    # Made-up rows with padding, commas, quotes, an empty string and nulls.
    rows = [(1, " APPL", 'Doe, "Jo"', 1.5), (2, "FB", "", None), (3, None, None, 2.0)]
    df = spark.createDataFrame(rows, "id long, company string, person string, sales double")
    path = os.path.join(scratch, "csv")
    files.write_csv(df, path, header=True)
    back = files.read_csv_typed(spark, path, "id long, company string, person string, sales double")
    assert sorted(back.collect()) == sorted(df.collect())
    strings = files.read_csv_strings(spark, path).orderBy("id").collect()
    assert strings[0].company == " APPL" and strings[0].person == 'Doe, "Jo"'


def test_frequency_reports_escape_backslash(spark, scratch):
    stats = spark.createDataFrame([("\\", 0.5, 1, "\\"), ("a", 0.5, 1, "A,a")], "letter string, percentage double, occurrences long, representations string")
    path = os.path.join(scratch, "rep")
    files.write_frequency_csv(stats, path, key="letter")
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted((r.letter, r.representations) for r in back.collect()) == [("\\", "\\"), ("a", "A,a")]
    files.write_frequency_json(stats, path + "_json", key="letter")
    assert spark.read.json(path + "_json").where(F.col("letter") == "\\").count() == 1


def test_libsvm_round_trip(spark, scratch):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1.25, Vectors.dense([0.1, 0.0, 3.0])), (0.0, Vectors.dense([1e-9, 2.0, 0.0]))], ["label", "features"])
    path = os.path.join(scratch, "svm")
    files.write_libsvm(df, path)
    back = sorted(files.read_libsvm_dense(spark, path, 3).collect())
    assert [(r.label, r.features) for r in back] == [(0.0, [1e-9, 2.0, 0.0]), (1.25, [0.1, 0.0, 3.0])]
