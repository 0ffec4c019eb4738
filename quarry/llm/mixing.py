"""Order of a corpus in which its sources appear at target weights, by Pfair scheduling.

Each source is cut into blocks of text.  Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due by
slot ``ceil((j + 1) / w)``.  Serving the earliest deadline among released blocks meets every deadline, so at any slot each source
is less than one block away from its share.  The whole corpus is scheduled, since a pattern that repeats would also repeat the
rounding of its weights.

Rows are only touched by DataFrame expressions.  The schedule is made from the sizes and weights of the sources and holds one number for
each block.  Blocks grow with very large corpora, so that the schedule never holds more than a few million numbers.  A source's text is measured in cells of a few thousand documents, so that a dominant source is spread over as many
tasks as it needs.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.sources.tables import read_table

#: Weights are whole multiples of one part in so many; over a billion slots this moves a source by less than a hundredth of a block.
WEIGHT_PARTS = 10**11


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``(source, size, weight)`` from ``sizes(source, size)``: shares of the corpus, flattened by ``exponent`` to favour small sources."""
    return sizes.select("source", "size", F.pow("size", F.lit(exponent)).alias("weight"))


def block_slots(weights: list[float | None], blocks: list[int]) -> list[np.ndarray]:
    """The slots of each source's blocks, in order.

    A source that has run out leaves its slots empty.  Weights that are null or not positive count as one part in ``WEIGHT_PARTS``: such
    a source has no share of the mix, and its blocks fill slots that others leave empty or follow at the end.
    """
    positive = [max(x or 0.0, 0.0) for x in weights]
    whole = sum(positive) or 1.0
    quotas = [max(1, round(x / whole * WEIGHT_PARTS)) for x in positive]
    total = sum(quotas)
    slots = [np.zeros(n, np.int64) for n in blocks]
    waiting = [(0, k, 0) for k, n in enumerate(blocks) if n]  # release, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // quotas[k]), k, j))
        _, k, j = heapq.heappop(ready)
        slots[k][j] = slot
        slot += 1
        if j + 1 < blocks[k]:
            heapq.heappush(waiting, ((j + 1) * total // quotas[k], k, j + 1))
    return slots


def mix_sources(rows: DataFrame, weights: DataFrame | None = None, source: str = "source", key: str = "doc_id", size: Column | None = None, block: int = 1 << 16, most_blocks: int = 4_000_000, cell_rows: int = 4096) -> DataFrame:
    """``(row, block, slot)`` for every row of ``rows``: the row as a struct, its source's block and the block's slot in the mix.

    Sorting by ``slot`` gives the mixed order.  ``size`` measures a row (default: the characters of ``text``), ``block`` is the size of a
    block, and a row belongs to the block in which it starts.  A corpus of more than ``most_blocks`` such blocks is cut into that many
    larger ones (25 MB each at 100 TB), and one more for each source at most.  Within a source, rows lie in hashed order of ``key``.  Every row is kept and appears
    once; the slots of a source that has run out stay empty, so the others keep their proportions.

    ``weights(source, weight)`` defaults to tempered shares.  A source without a weight comes last.  Null is a source
    like any other; null or empty texts measure 1; ties and repeated rows follow each other; an empty table gives no rows.
    """
    measure = F.greatest(F.coalesce(F.length("text") if size is None else size, F.lit(1)), F.lit(1)).cast("long")
    cells = max(1, -(-rows.count() // cell_rows))
    spread = F.xxhash64(key)
    sized = rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), measure.alias("size"), spread.alias("place"), F.pmod(spread, F.lit(cells)).alias("cell"))
    totals = sized.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("source").alias("own"), F.col("cell").alias("at"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    sources = totals.groupBy("source").agg(F.sum("size").alias("size"))
    wanted = tempered_weights(sources) if weights is None else sources.join(weights.select(F.col("source").alias("own"), "weight"), F.col("source").eqNullSafe(F.col("own")), "left").select("source", "size", "weight")
    plan = wanted.orderBy("source").collect()
    block = max(block, -(-sum(x["size"] for x in plan) // most_blocks))
    given = block_slots([x.weight for x in plan], [-(-x["size"] // block) for x in plan])
    names = pa.array([x.source for x in plan], to_arrow_type(sources.schema["source"].dataType))
    slots = rows.sparkSession.createDataFrame(pa.table({"of": names, "slots": pa.array(given, pa.list_(pa.int64()))}))

    inside = Window.partitionBy("source", "cell").orderBy("place", f"row.{key}").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum("size").over(inside) - F.col("size")
    placed = sized.select("row", "source", "cell", start.alias("start")).join(bases, F.col("source").eqNullSafe(F.col("own")) & (F.col("cell") == F.col("at")))
    blocks = placed.select("row", "source", F.floor((F.col("base") + F.col("start")) / block).alias("block"))
    slot = F.element_at("slots", (F.col("block") + 1).cast("int"))
    return blocks.join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("of"))).select("row", "block", slot.alias("slot"))


def mixed_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, sorted into the mixed order of their sources."""
    return mix_sources(docs).orderBy("slot", "row.source", F.xxhash64("row.doc_id"), "row.doc_id").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block and slot of every document in a mix with tempered source weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return mix_sources(docs, size=F.col("n_chars")).select("row.doc_id", "row.source", "row.n_chars", "block", "slot")
