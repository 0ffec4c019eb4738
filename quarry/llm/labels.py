"""Labels brought to documents without moving the texts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import stored


def with_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the ``label`` (0 or 1) that ``labels(doc_id, label)`` gives a document, null if it has none.

    ``labels`` holds each ``doc_id`` once.  Joining large tables by ``doc_id`` would shuffle every text.  Where ``docs`` is read from files that number their
    rows, only ids and row numbers are joined.  Their result, two bits for a row and 64 rows together, is so small that it travels to the texts.
    """
    place = {"_file": F.xxhash64("_metadata.file_path"), "_rows": F.shiftright("_metadata.row_index", 6), "_row": F.col("_metadata.row_index") % 64}
    try:
        placed = docs.withColumns(place)
    except AnalysisException:
        return docs.join(labels.select("doc_id", "label"), "doc_id", "left").select(*docs.columns, "label")
    bit = F.expr("shiftleft(1L, cast(_row as int))")
    bits = [F.bit_or(F.when(F.col("label") == x, bit).otherwise(F.lit(0))).alias(name) for x, name in enumerate(("_zeros", "_ones"))]
    marks = stored(placed.select("doc_id", *place).join(labels, "doc_id").groupBy("_file", "_rows").agg(*bits))
    label = F.when(F.getbit("_ones", "_row") == 1, 1).when(F.getbit("_zeros", "_row") == 1, 0)
    return placed.join(marks, ["_file", "_rows"], "left").select(*docs.columns, label.alias("label"))
