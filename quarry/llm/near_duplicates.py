"""Similarity join of documents on word-shingle sets, by partitioning the universe of shingles.

Two sets with Jaccard similarity of at least ``t`` differ in at most ``H`` elements, a bound that follows from their sizes.  If all
shingles are dealt to ``m`` segments by hash, then some segment of both sets is equal (``m > H``), or differs in at
most one element (``2 m > H``).  Sets are therefore indexed by their segments, or by their segments and all
one-deletion neighbours of these.  Which of the two is cheaper is decided for each band of set sizes.  Candidates
that share an index entry are refuted by a parity sketch or verified on the whole texts.

Index entries are never expanded into all pairs.  First every set is compared with one other, the smallest id of
most of its entries; this joins groups of near copies.  Then only sets that share an entry but still lie in different components
are compared, so no link that changes a component is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.components import stored, connected_components
from quarry.llm.words import mix, sequence_hashes, texts, word_hashes
from quarry.sources.tables import read_table

#: Fewest and most 64-bit values of a sketch, both powers of two, and up to how many are compared one by one.
LEAST_LONGS, MOST_LONGS, FEW_LONGS = 4, 256, 16
FEATURE_SCHEMA = "doc_id long, n long, set_hash binary, sketch array<long>, entries array<long>"
BAND_RATIO = 1.35


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words, A-Z lower-cased; a shorter text is one run; no words, no run."""
    found = word_hashes(text, fold=True)
    return np.unique(sequence_hashes(found, min(words, max(1, len(found)))))


def most_differences(total: int, percent: int) -> int:
    """Largest symmetric difference of two sets with ``total`` elements together that are similar enough."""
    return total * (100 - percent) // (100 + percent)


@lru_cache(maxsize=4096)
def band_plan(band: int, percent: int) -> tuple[int, bool, int]:
    """Number of segments for a size band, whether one-deletion neighbours are indexed, and how many segments are spare.

    Unrelated sets share empty segments.  ``spare`` more segments than needed are equal in similar sets, so a set
    with at most that many empty ones need not index them.  The cost of a plan is its index entries per set, plus the comparisons to
    expect from segments that hold too few shingles to tell sets apart.
    """
    low, high = BAND_RATIO**band, BAND_RATIO ** (band + 1)
    differ = most_differences(2 * math.ceil(high), percent)
    empty = (differ + 1) * math.exp(-low / (differ + 1))
    spare = math.ceil(empty + 4 * math.sqrt(empty)) if differ > 8 else 0

    def cost(segments: int, deletions: bool, _: int) -> float:
        mean, few = low / segments, 2 if deletions else 0
        chance = math.exp(-mean) * sum(mean**k / math.factorial(k) for k in range(few + 1)) if segments > 1 else 0
        return segments + low * deletions + (deletions or not spare) * 1000 * segments * chance

    return min(((differ + 1 + spare, False, spare), (differ // 2 + 1, True, 0)), key=lambda x: cost(*x))


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: for its own size band, and for the next if similar sets may lie there."""
    n = len(shingles)
    band = int(math.log(n) / math.log(BAND_RATIO) + 1e-9)
    largest = n * 100 // percent
    mixed = mix(shingles)
    out = []
    for b in range(band, int(math.log(largest) / math.log(BAND_RATIO) + 1e-9) + 1):
        segments, deletions, spare = band_plan(b, percent)
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, segment, mixed)
        name = np.arange(segments, dtype=np.uint64) + np.uint64(b << 40)
        whole = mix(sums ^ mix(name))
        filled = np.bincount(segment, minlength=segments) > 0
        out.append(whole[filled] if segments - filled.sum() <= spare else whole)
        if deletions:
            out.append(mix((sums[segment] - mixed) ^ mix(name[segment])))
    return np.unique(np.concatenate(out)).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of the lowest hash values, whether an odd number of shingles has it.

    Each shingle that only one of two sets holds changes one bit, so differing bits never exceed differing shingles.
    There is at least one bit for each shingle up to the longest sketch.  Lengths are powers of two: the two halves of a
    sketch, combined by exclusive or, are the sketch of half its length.
    """
    longs = min(MOST_LONGS, max(LEAST_LONGS, 1 << (len(shingles) - 1).bit_length() >> 6))
    bits = np.bincount((shingles & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(bits.astype(bool), bitorder="little").view(np.int64)


def _features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch):
                s = shingle_set(text, words)
                whole = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s))]).tobytes() if len(s) else None
                rows.append((len(s), whole, parity_sketch(s) if len(s) else None, index_entries(s, percent) if len(s) else None))
            n, whole, sketch, entries = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(whole, pa.binary()), pa.array(sketch, pa.list_(pa.int64())), pa.array(entries, pa.list_(pa.int64()))], ["doc_id", "n", "set_hash", "sketch", "entries"])

    return docs.select("doc_id", "text").mapInArrow(find, FEATURE_SCHEMA)


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or sketches rule out enough similarity."""
    x, y, n, m = (F.col(name) for name in (f"{a}.sketch", f"{b}.sketch", f"{a}.n", f"{b}.n"))

    def halved(sketch: Column) -> Column:
        half = F.shiftright(F.size(sketch), 1)
        return F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda low, high: low.bitwiseXOR(high))

    def differing(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, bits: total + bits)

    few = sum((F.coalesce(F.bit_count(F.get(x, F.lit(k)).bitwiseXOR(F.get(y, F.lit(k)))), F.lit(0)) for k in range(FEW_LONGS)), F.lit(0))
    same = F.size(x) == F.size(y)
    differ = F.when(same & (F.size(x) <= FEW_LONGS), few).when(same, differing(x, y)).when(F.size(x) == 2 * F.size(y), differing(halved(x), y)).when(2 * F.size(x) == F.size(y), differing(x, halved(y))).otherwise(0)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (differ * (100 + percent) <= (n + m) * (100 - percent))


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose whole texts are similar enough.

    ``pairs`` is a stored table, so Spark knows its size: while it is small it travels to the texts, and only texts of pairs are shuffled.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            keep = []
            for a, first, second in zip(batch.column("a").to_pylist(), texts(batch, "first"), texts(batch, "second"), strict=True):
                if last != a:
                    last, x = a, shingle_set(first, words)
                y = shingle_set(second, words)
                same = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda key, name: docs.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    first = side("a", "first").join(pairs, "a", "left_semi")
    return pairs.join(side("b", "second"), "b").join(first, "a").select("a", "b", "first", "second").mapInArrow(check, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``.

    Documents link if the Jaccard similarity of their sets of ``words``-word shingles is at least ``percent`` / 100;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Null, empty and blank texts have no shingles and
    link with nothing.  Rows that repeat a ``doc_id`` count as one node with the links of all their texts.  Rows without
    a ``doc_id`` link with nothing and have no component.  Further columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    features = stored(_features(docs, words, percent))
    full = features.where("n > 0 and doc_id is not null")
    classes = full.groupBy("n", "set_hash").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    reps = classes.select(F.col("rep").alias("doc_id")).distinct()
    entries = full.select("doc_id", F.explode("entries").alias("entry"))
    same = Window.partitionBy("entry")
    groups = entries.select("doc_id", "entry", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last")).where("first < last")
    shared = stored(groups.drop("last").join(reps, "doc_id", "left_semi"))
    compact = full.select("doc_id", "n", "sketch").join(reps, "doc_id", "left_semi")

    stars = shared.where("first < doc_id").groupBy(F.col("first").alias("a"), F.col("doc_id").alias("b")).agg(F.count("*").alias("entries"))
    near = stars.alias("p").join(compact.alias("x"), F.expr("p.a = x.doc_id")).join(compact.alias("y"), F.expr("p.b = y.doc_id")).where(_may_link("x", "y", percent))
    best = stored(near.groupBy("p.b").agg(F.max(F.struct("p.entries", -F.col("p.a"))).alias("best")).select((-F.col("best.col2")).alias("a"), "b"))
    copies = full.join(classes.where("copies > 1"), ["n", "set_hash"]).where("doc_id > rep").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    links = stored(_verified(best, docs, words, percent).unionByName(copies))
    groups = stored(connected_components(links))

    named = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("entry", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = named.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = named.join(mixed, "entry", "left_semi").join(compact, "doc_id")
    apart = rest.alias("x").join(rest.alias("y"), F.expr("x.entry = y.entry and x.doc_id < y.doc_id and x.component <> y.component") & _may_link("x", "y", percent))
    late = stored(apart.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct().join(best, ["a", "b"], "left_anti"))
    more = stored(_verified(late, docs, words, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return features.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: sets of 3-word shingles with a similarity of 0.9 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
