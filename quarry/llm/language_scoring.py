"""Selection scores from two language models: cross-entropy under a target model minus that under a background model.

Both are interpolated bigram models over one vocabulary, counted over all documents: the target model over chosen documents, the
background model over the rest.  Every word and word pair of the corpus has losses of its own.  After any word, the probabilities of all words
and of the text's end add up to 1.

The models grow with the corpus, so no task holds them whole.  Documents are numbered in blocks of about two million words.  Each block
sends its different words and pairs with their counts to the ranges of hashes to which they belong, where they are added up, and gets the sums
for its own words and pairs back.  A frequent word thus travels once for each block and not once for each document, and
what occurs once in the corpus is known to its own block already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.labels import with_label
from quarry.llm.quotient_filter import packed, unpacked
from quarry.llm.words import mix, texts, word_hashes
from quarry.operators.components import stored
from quarry.sources.tables import read_table

BLOCK_WORDS = 1 << 21
#: First bits of keys that are looked at together, and pairs whose keys are made at a time.
SLICE_BITS, PIECE = 3, 1 << 18
#: Fewest ranges of hashes, and the words of the corpus from which on there are more.
LEAST_RANGES, RANGE_WORDS = 512, 1 << 23
_ODD = np.uint64(0x9E3779B97F4A7C15)
BLOCKS = "block long, doc_id array<long>, target array<boolean>, sizes array<long>, words binary, places binary, in_target long, in_background long"
COUNTS = "block long, part long, keys binary, target binary, background binary"
SUMS = "block long, part long, keys long, sums binary, n_words long"
LOSSES = "doc_id long, n_words long, target double, background double"


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [x.split() for x in schema.split(", ")]
    return pa.record_batch([pa.array([row[k] for row in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: the hashes of the different words, frequent ones first, and each word's place among them."""

    def block(number: int, ids: list, flags: list[bool], found: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in found], np.int64)
        words, inverse, uses = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        places = rank[inverse].view(np.uint8).reshape(-1, 4).T.tobytes()  # by byte, as the high ones are mostly zero and pack well
        chosen = int(sizes[np.array(flags, bool)].sum())
        return _batch(BLOCKS, [(number, ids, flags, sizes.tolist(), words[order].tobytes(), places, chosen, int(sizes.sum()) - chosen)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, flags, found = [], [], []
        for batch in batches:
            for doc_id, text, chosen in zip(batch.column("doc_id").to_pylist(), texts(batch), batch.column("target").to_pylist(), strict=True):
                ids.append(doc_id)
                flags.append(bool(chosen))
                found.append(word_hashes(text, fold=True))
                size += len(found[-1]) + 1
                if size >= BLOCK_WORDS:
                    yield block(number, ids, flags, found)
                    number, size, ids, flags, found = number + 1, 0, [], [], []
        if ids:
            yield block(number, ids, flags, found)

    return docs.select("doc_id", "text", "target").mapInArrow(encode, BLOCKS)


class _Block:
    """The words and pairs of a block and their keys, which are even for words and odd for pairs.

    A block has millions of pairs.  So that they don't all have to be sorted and counted at once, the keys come in slices of equal first bits.
    """

    def __init__(self, sizes: list[int], target: list[bool], words: bytes, places: bytes):
        self.words = np.frombuffer(words, np.uint64)
        self.places = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view(np.int32)[:, 0]
        self.doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.target = np.array(target, bool)[self.doc]
        self.second = np.flatnonzero(self.doc[1:] == self.doc[:-1]).astype(np.int32) + np.int32(1)
        self.pairs = np.empty(len(self.second), np.uint64)
        for at in range(0, len(self.second), PIECE):
            second = self.second[at : at + PIECE]
            self.pairs[at : at + PIECE] = mix(self.words[self.places[second - 1]] * _ODD + self.words[self.places[second]]) | np.uint64(1)

    def slices(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Sorted keys, how often each occurs in the block's target and other texts, and for the slice's words and pairs which they are and their keys."""
        singles = [np.bincount(self.places[self.target == flag], minlength=len(self.words)) for flag in (True, False)]
        keys_of_words = self.words & ~np.uint64(1)
        for k in range(1 << SLICE_BITS):
            word, pair = (np.flatnonzero(x >> np.uint64(64 - SLICE_BITS) == k) for x in (keys_of_words, self.pairs))
            keys, at = np.unique(np.concatenate([keys_of_words[word], self.pairs[pair]]), return_inverse=True)
            of_word, of_pair = at[: len(word)], at[len(word) :]
            in_target = self.target[self.second[pair]]
            uses = np.array([np.bincount(of_pair[in_target == flag], minlength=len(keys)) for flag in (True, False)])
            for use, single in zip(uses, singles, strict=True):
                np.add.at(use, of_word, single[word])
            yield keys, uses, word, of_word, pair, of_pair


def _rows(table: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """One row at a time, as those of blocks are large."""
    return (table.slice(k, 1).to_pylist()[0] for k in range(table.num_rows))


def _counts(blocks: DataFrame, bits: int) -> DataFrame:
    """How often each block has its words and pairs in target and in background texts, cut into ``2**bits`` ranges of keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows(batch)):
            for keys, uses, *_ in _Block(row["sizes"], row["target"], row["words"], row["places"]).slices():
                parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
                yield _batch(COUNTS, [(row["block"], int(parts[a]), keys[a:b].tobytes(), packed(uses[0, a:b]), packed(uses[1, a:b])) for a, b in zip(cuts, cuts[1:], strict=False) if a < b])

    return blocks.select("block", "target", "sizes", "words", "places").mapInArrow(count, COUNTS)


def _added(group: pa.Table) -> pa.Table:
    """For one range of keys, what every block gets back: the sums of its keys, or 0 for those that occur only once."""
    keys = [np.frombuffer(x, np.uint64) for x in group["keys"].to_pylist()]
    unique, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    counts = lambda name: np.concatenate([unpacked(x, len(k), 0)[0] for x, k in zip(group[name].to_pylist(), keys, strict=True)])
    sums = np.array([np.bincount(inverse, counts(x), len(unique)) for x in ("target", "background")]).astype(np.int64)
    sums[:, sums.sum(0) == 1] = 0
    n_words = int((unique & np.uint64(1) == 0).sum())
    ends = np.cumsum([len(x) for x in keys]).tolist()
    rows = zip(group["block"].to_pylist(), group["part"].to_pylist(), [0, *ends[:-1]], ends, strict=True)
    return pa.Table.from_batches([_batch(SUMS, [(block, part, b - a, b"".join(packed(x) for x in sums[:, inverse[a:b]]), n_words if a == 0 else 0) for block, part, a, b in rows])])


def selection_scores(docs: DataFrame, backoff: float = 0.3) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, score)`` per row of ``docs(doc_id, text, target)``.

    Losses are means per word in nats, and ``score`` is their difference: the lower it is, the closer a text is to the target documents.
    Null ``target`` counts as background.  Null, empty and blank texts have no words and null losses.  Repeated rows are all
    counted and score alike; further columns are ignored; an empty table gives no rows.
    """
    blocks = stored(_blocks(docs))
    totals = np.array([x or 0 for x in blocks.agg(F.sum("in_target"), F.sum("in_background")).first()], np.float64)
    bits = max(LEAST_RANGES, int(totals.sum()) // RANGE_WORDS).bit_length() - 1
    sums = stored(_counts(blocks, bits).groupBy("part").applyInArrow(_added, SUMS))
    n_words = sums.agg(F.sum("n_words")).first()[0] or 0

    def losses_of(row: dict, sums: list[dict]) -> pa.RecordBatch:
        own = _Block(row["sizes"], row["target"], row["words"], row["places"])
        single, pair = np.empty((2, len(own.words))), np.empty((2, len(own.pairs)))
        parts = iter(sums)
        for keys, uses, word, of_word, second, of_pair in own.slices():
            at = 0
            while at < len(keys):
                part = next(parts)
                target, end = unpacked(part["sums"], part["keys"], 0)
                whole = np.array([target, unpacked(part["sums"], part["keys"], end)[0]]).astype(np.int64)
                np.copyto(uses[:, at : at + part["keys"]], whole, where=whole.any(0))
                at += part["keys"]
            single[:, word], pair[:, second] = uses[:, of_word], uses[:, of_pair]
        found = []
        for k in (0, 1):
            rates = (single[k] + 0.5) / (totals[k] + 0.5 * n_words)
            loss = -np.log(rates)[own.places]
            for at in range(0, len(own.second), PIECE):
                second = own.second[at : at + PIECE]
                before, after = single[k, own.places[second - 1]], rates[own.places[second]]
                joint = np.where(before > 0, (1 - backoff) * pair[k, at : at + PIECE] / np.maximum(before, 1) + backoff * after, after)
                loss[second] = -np.log(joint)
            found.append(np.bincount(own.doc, loss, len(row["sizes"])).tolist())
        return _batch(LOSSES, list(zip(row["doc_id"], row["sizes"], *found, strict=True)))

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        found = sums.sort_by("part").select(["keys", "sums"]).to_pylist()
        return pa.Table.from_batches([losses_of(row, found) for row in _rows(block)])

    own = blocks.select("block", "doc_id", "target", "sizes", "words", "places").groupBy("block")
    losses = own.cogroup(sums.select("block", "part", "keys", "sums").groupBy("block")).applyInArrow(score, LOSSES)
    mean = lambda column: F.when(F.col("n_words") > 0, F.col(column) / F.col("n_words"))
    return losses.select("doc_id", "n_words", mean("target").alias("target_loss"), mean("background").alias("background_loss"), (mean("target") - mean("background")).alias("score"))


def document_selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good quality than to all others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("label", F.lit(1))
    return selection_scores(with_label(docs, good).withColumn("target", F.col("label") == 1))
