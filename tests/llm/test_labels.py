"""Labels of documents that are read from files or made in memory (all rows are made up for the test)."""

import random

from quarry.llm.labels import with_label


def test_labels_reach_texts_without_a_shuffle(spark, tmp_path, capsys):
    """Labels by id are too large to broadcast here, while their bits are small enough."""
    draw = random.Random(5)
    ids = [draw.getrandbits(60) for _ in range(20_000)]
    rows = [(x, f"text {x}") for x in ids + ids[:100]] + [(None, "no id"), (ids[0], None)]
    known = {x: draw.randrange(2) for x in ids[::2]}
    path, labelled = str(tmp_path / "documents"), str(tmp_path / "labels")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    spark.createDataFrame([*known.items(), (7, 1), (None, 1)], "doc_id long, label int").write.parquet(labelled)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    try:
        found = with_label(spark.read.parquet(path), spark.read.parquet(labelled))
        assert found.columns == ["doc_id", "text", "label"]
        found.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        order = lambda x: (x[0] or 0, x[1] or "")
        assert sorted((tuple(x) for x in found.collect()), key=order) == sorted(((*x, known.get(x[0])) for x in rows), key=order)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_labels_of_rows_in_memory(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d")], "doc_id long, text string")
    found = with_label(docs, spark.createDataFrame([(1, 0), (3, 1), (None, 1)], "doc_id long, label int"))
    assert {(x.text, x.label) for x in found.collect()} == {("a", 0), ("b", 0), ("c", None), (None, 1), ("d", None)}
