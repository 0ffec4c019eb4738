"""Removal of passages that an earlier document already holds, by relative Lempel-Ziv parsing.

The corpus is its own reference.  It is indexed in blocks: every window of ``window`` words belongs to the smallest
hashed run of ``ANCHOR`` words inside it, its anchor, and equal windows share the anchor and therefore the block.
Within a block, passages are read in document order and parsed greedily against what
earlier documents left there: a factor runs on as long as its next window continues the same source passage.
A factor that ends at a block's edge goes on in the neighbouring block.  Such factors overlap and are joined when a document's spans are put together.

A passage travels as the hashes of its windows, once, and only next to its anchor.  The memory of an anchor is bounded; windows
beyond it are settled by an ordinary aggregation over window hashes.

A run of words that very many documents share would send all of them to one task.  The block of such an anchor is therefore split by document
into shares.  Each share is parsed like a block, and the windows that are new to it are settled across the shares by the same aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import stored
from quarry.llm.words import sequence_hashes, texts, word_hashes
from quarry.sources.tables import read_table

HASH_BYTES = 8
PASSAGE_SCHEMA = "anchor long, share int, doc_id long, start int, windows binary"
#: An anchor is split if it has more than one in so many of all passages, so no more anchors than this are ever split.
SPLIT_ANCHORS = 20_000
FACTOR_SCHEMA = "doc_id long, start int, length int, source_id long, source_start int, anchor long, open binary"


def anchor_runs(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor hash and the first window of each run of windows with the same anchor; none if there are too few words."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width = sequence_hashes(words, anchor), window - anchor + 1
    reach = 1
    while reach < width:  # minimum over 2, 4, 8 ... anchors, then over all of a window
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    edges = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[edges].view(np.int64), edges


def anchored_passages(words: np.ndarray, window: int, anchor: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(anchor hash, first window, window hashes)`` for each run of windows with the same anchor."""
    keys, edges = anchor_runs(words, window, anchor)
    hashes = sequence_hashes(words, window).view(np.uint8).reshape(-1, HASH_BYTES)
    for key, a, b in zip(keys.tolist(), edges.tolist(), [*edges[1:].tolist(), len(hashes)], strict=True):
        yield key, a, hashes[a:b]


def common_anchors(docs: DataFrame, window: int, anchor: int, least: int) -> dict[int, int]:
    """Anchors with more than ``least`` passages and more than their part of all, each with the number of shares to split it into."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [anchor_runs(word_hashes(text), window, anchor)[0] for text in texts(batch)]
            found, times = np.unique(np.concatenate([np.zeros(0, np.int64), *keys]), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(times)], ["anchor", "passages"])

    counts = docs.where("doc_id is not null").select("text").mapInArrow(count, "anchor long, passages long").groupBy("anchor").agg(F.sum("passages").alias("passages"))
    counts = stored(counts.where(F.col("passages") > 1))
    size = max(least, (counts.agg(F.sum("passages")).first()[0] or 0) // SPLIT_ANCHORS)
    return {x.anchor: -(-x.passages // size) for x in counts.where(F.col("passages") > size).collect()}


def _passages(docs: DataFrame, window: int, anchor: int, shares: dict[int, int]) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                words = word_hashes(text)
                if len(words) >= window:
                    rows += ((key, hash((doc_id,)) % shares[key] if key in shares else None, doc_id, start, found.tobytes()) for key, start, found in anchored_passages(words, window, anchor))
                if len(rows) > 50_000:
                    yield _batch(rows, PASSAGE_SCHEMA)
                    rows = []
            yield _batch(rows, PASSAGE_SCHEMA)

    return docs.where("doc_id is not null").mapInArrow(cut, PASSAGE_SCHEMA)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def parse_passage(doc_id: int, start: int, windows: bytes, known: dict[bytes, tuple[int, int]], most: int, shared: bool = False) -> tuple[list[tuple], bytes]:
    """Factors of one passage against the windows ``known`` from earlier documents, and positions left open.

    New windows become known unless ``most`` are; those are returned as open, four bytes for each position.  With ``shared``, other
    tasks may know earlier documents, so all windows that no earlier document here holds are open.
    """
    factors: list[list] = []
    left = []
    for k in range(0, len(windows), HASH_BYTES):
        key, at = windows[k : k + HASH_BYTES], start + k // HASH_BYTES
        source = known.get(key)
        if source is None:
            if len(known) < most:
                known[key] = (doc_id, at)
            if shared or key not in known:
                left.append(at)
        elif source[0] == doc_id:
            if shared:
                left.append(at)
        else:
            last = factors[-1] if factors else None
            if last and last[0] + last[1] == at and source == (last[2], last[3] + last[1]):
                last[1] += 1
            else:
                factors.append([at, 1, *source])
    return [tuple(x) for x in factors], np.array(left, np.int32).tobytes()


def _factors(passages: DataFrame, most: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known = None, {}
        held = None  # a passage of a whole block is only parsed once a second one appears
        for batch in batches:
            rows = []
            keys, shares = batch.column("anchor").to_numpy(), batch.column("share").fill_null(-1).to_numpy()
            same = np.concatenate([[block is not None and len(keys) and (keys[0], shares[0]) == block], (keys[1:] == keys[:-1]) & (shares[1:] == shares[:-1])])
            needed = np.flatnonzero(same | np.concatenate([same[1:], [True]]) | (shares >= 0))
            part = batch.take(pa.array(needed))
            for key, share, doc_id, start, windows in zip(part.column("anchor").to_pylist(), shares[needed].tolist(), *(part.column(x).to_pylist() for x in ("doc_id", "start", "windows")), strict=True):
                if (key, share) != block:
                    block, known, held = (key, share), {}, None
                    if share < 0:
                        held = doc_id, start, windows
                        continue
                if held:
                    parse_passage(*held, known, max(most, len(held[2])))
                    held = None
                found, left = parse_passage(doc_id, start, windows, known, most, share >= 0)
                rows += ((doc_id, at, n, source, place, None, None) for at, n, source, place in found)
                if left:
                    first = np.frombuffer(left, np.int32) - start
                    rows += ((doc_id, start + int(x), 0, None, None, key, windows[x * HASH_BYTES : (x + 1) * HASH_BYTES]) for x in first)
            yield _batch(rows, FACTOR_SCHEMA)

    return passages.repartition("anchor", "share").sortWithinPartitions("anchor", "share", "doc_id", "start").mapInArrow(parse, FACTOR_SCHEMA)


def repeated_factors(docs: DataFrame, window: int = 50, anchor: int = 24, most: int = 2_000_000, share: int = 1000) -> DataFrame:
    """Factors ``(doc_id, start, length, source_id, source_start)``: runs of windows that an earlier document holds.

    ``start`` counts words from 0 and ``length`` counts windows, so a factor covers ``length + window - 1`` words.
    Documents are ordered by ``doc_id``; repeats within one document are no factors.  ``most`` bounds the windows
    kept in memory for one anchor.  Anchors with more than ``share`` passages are split, if they also stand out from the whole corpus.
    """
    docs = docs.select("doc_id", "text")
    found = stored(_factors(_passages(docs, window, anchor, common_anchors(docs, window, anchor, share)), most))
    rest = found.where("open is not null")
    first = rest.groupBy("anchor", "open").agg(F.min(F.struct("doc_id", "start")).alias("source"))
    late = rest.select("anchor", "open", "doc_id", "start").join(first, ["anchor", "open"]).where("doc_id > source.doc_id")
    return found.where("open is null").select("doc_id", "start", "length", "source_id", "source_start").unionByName(
        late.select("doc_id", "start", F.lit(1).alias("length"), F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` per row: the words outside all repeated windows, joined by one space.

    A word goes if any window of ``window`` words that covers it also starts in a document with a smaller ``doc_id``.
    Null and empty texts have no words.  Texts shorter than the window stay whole, as do rows without ``doc_id``.  Rows that share a ``doc_id`` are
    not compared with each other, and each loses what is repeated at the same place of any of them.  Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_factors(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(texts(batch), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                for span in found or ():
                    if span["start"] < len(words):
                        gone[span["start"]] += 1
                        gone[min(len(words), span["start"] + span["length"] + window - 1)] -= 1
                keep = np.cumsum(gone)[:-1] == 0
                kept = words if keep.all() else [words[k] for k in np.flatnonzero(keep)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in 50-word passages that an earlier document holds, and a digest of the rest."""
    out = remove_repeats(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
