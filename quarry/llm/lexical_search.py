"""Ranked search by words, exact, over posting lists that are stored in blocks of similar documents.

The index consists of shards of about a million words, or fewer if texts are very short.  Within a shard, documents are projected to a few random directions and
grouped around sample documents, and every word's posting list is stored in blocks, one for each group that holds the word.  A block
keeps the highest impact of its word, so the blocks of a group together form the coordinatewise maximum of its documents.  From these summaries follows
the highest score that a query could reach in a group.  Blocks are read, best groups first, until no summary exceeds the scores already found.

Queries travel in blocks of items to every shard, and the best documents of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import texts
from quarry.operators.components import stored
from quarry.sources.tables import read_table

SHARD_TERMS, SHARD_DOCS = 1 << 20, 1 << 13
#: A shard is a row of 10 to 20 MB, so only a few share a file.
FILE_SHARDS = 4
GROUP_DOCS, DIRECTIONS = 8, 16
QUERY_ITEMS = 1 << 10
INDEX_SCHEMA = "doc_ids array<long>, terms array<string>, uses array<long>, group_starts binary, docs binary, impacts binary, peaks binary"
HIT_SCHEMA = "item_id long, doc_id long, score long"
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERMS = bytes(x if x > 127 or chr(x).isdigit() or 97 <= x <= 122 else x + 32 if 65 <= x <= 90 else 32 for x in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, with A-Z lower-cased."""
    return text.translate(_TERMS).split()


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many texts have at least one term, and how many terms they have together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(terms(x)) for x in texts(batch)]
            yield pa.record_batch([[sum(x > 0 for x in sizes)], [sum(sizes)]], ["texts", "terms"])

    return tuple(x or 0 for x in docs.select("text").mapInArrow(count, "texts long, terms long").agg(F.sum("texts"), F.sum("terms")).first())


def _groups(doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """A group for each document: that of the most similar of evenly spaced sample documents, by random projection."""
    directions = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (n_terms, DIRECTIONS)).T.copy()
    rarity = np.log1p(n_docs / np.bincount(term, minlength=n_terms))[term] * impact
    place = np.stack([np.bincount(doc, direction[term] * rarity, n_docs) for direction in directions], 1)
    place /= np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
    return (place @ place[::GROUP_DOCS].T).argmax(1)


def build_shard(doc_ids: list[int | None], found: list[list[bytes]], mean_terms: tuple[int, int]) -> dict:
    """The index of some documents with their terms; ``mean_terms`` is the mean number of terms as (texts, terms)."""
    n_texts, n_terms = mean_terms
    sizes = np.array([len(x) for x in found], np.int64)
    numbered = pa.array([*chain.from_iterable(found)], pa.large_binary()).dictionary_encode()
    names = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
    keys, tf = np.unique(np.repeat(np.arange(len(found)), sizes) * len(names) + numbered.indices.to_numpy(), return_counts=True)
    doc, term = np.divmod(keys, len(names))
    length = np.array([25 + 75 * int(n) * n_texts // n_terms for n in sizes], np.int64)
    impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])

    group = _groups(doc, term, impact, len(found), len(names))
    order = np.argsort(group, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc = place[doc]  # documents of a group now lie next to each other, and with them the postings of a block
    at = np.lexsort((doc, term))
    doc, term, impact = doc[at], term[at], impact[at]
    group_starts = np.searchsorted(group[order], np.arange(int(group.max()) + 2)).astype(np.int32)
    uses = np.bincount(term, minlength=len(names))
    return {
        "doc_ids": [doc_ids[k] for k in order],
        "terms": [x.decode("utf-8", "replace") for x in names],
        "uses": uses.tolist(),
        "group_starts": group_starts.tobytes(),
        "docs": doc.astype(np.int32).tobytes(),
        "impacts": impact.astype(np.int32).tobytes(),
        "peaks": np.maximum.reduceat(impact, _block_starts(uses, doc, group_starts)[0]).astype(np.int32).tobytes(),
    }


def _block_starts(uses: np.ndarray, docs: np.ndarray, group_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of the posting lists start, and the groups they belong to."""
    group = np.repeat(np.arange(len(group_starts) - 1), np.diff(group_starts))[docs]
    first = np.concatenate([[True], group[1:] != group[:-1]])
    first[np.cumsum(uses)[:-1]] = True
    starts = np.flatnonzero(first)
    return starts, group[starts]


def build_index(docs: DataFrame, size: tuple[int, int], shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Stored index shards over the whole texts of ``docs(doc_id, text)``; texts without terms are left out."""
    kinds = {"array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in INDEX_SCHEMA.split(", "))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, n = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                if words := terms(text):
                    ids.append(doc_id)
                    found.append(words)
                    n += len(words)
                if n >= shard_terms or len(ids) >= SHARD_DOCS:
                    yield pa.RecordBatch.from_pylist([build_shard(ids, found, size)], schema)
                    ids, found, n = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([build_shard(ids, found, size)], schema)

    return stored(docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA), FILE_SHARDS)


class Shard:
    """One shard, opened for searching; ``read`` counts the postings that were read."""

    def __init__(self, row: dict, terms: dict[str, int] | None = None):
        """``terms`` gives the places of those terms that searches can ask for, if not of all."""
        self.ids = np.array([0 if x is None else x for x in row["doc_ids"]], np.int64)
        self.named = np.array([x is not None for x in row["doc_ids"]], bool)
        self.terms = {x: k for k, x in enumerate(row["terms"])} if terms is None else terms
        self.group_starts, self.docs, self.impacts, self.peaks = (np.frombuffer(row[x], np.int32) for x in ("group_starts", "docs", "impacts", "peaks"))
        uses = np.array(row["uses"], np.int64)
        starts, self.groups = _block_starts(uses, self.docs, self.group_starts)
        self.starts = np.append(starts, len(self.docs))
        self.term_blocks = np.searchsorted(starts, np.append(0, np.cumsum(uses)))
        self.read = 0

    def best(self, query: list[tuple[str, int]], k: int) -> list[tuple[int, int]]:
        """``(doc_id, score)`` of the ``k`` documents with the highest sums of weight times impact above 0, ties to smaller ids."""
        known = [(self.terms[term], weight) for term, weight in query if term in self.terms]
        if not known:
            return []
        own = [np.arange(self.term_blocks[t], self.term_blocks[t + 1]) for t, _ in known]
        blocks = np.concatenate(own)
        weights = np.repeat(np.array([w for _, w in known], np.int64), [len(x) for x in own])
        bounds = np.zeros(len(self.group_starts) - 1, np.int64)
        np.add.at(bounds, self.groups[blocks], weights * self.peaks[blocks])
        order = np.argsort(-bounds, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, 2
        while len(left := order[at : at + step]) and (left := left[bounds[left] >= (scores[-1] if len(scores) == k else 1)]).size:
            chosen = np.zeros(len(bounds), bool)
            chosen[left] = True
            at, step = at + step, 2 * step
            use = np.flatnonzero(chosen[self.groups[blocks]])
            first = self.starts[blocks[use]]
            sizes = self.starts[blocks[use] + 1] - first
            places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            self.read += len(places)
            sums = np.zeros(len(self.ids), np.int64)
            np.add.at(sums, self.docs[places], np.repeat(weights[use], sizes) * self.impacts[places])
            hit = np.flatnonzero((sums > 0) & self.named)
            ids, scores = np.concatenate([ids, self.ids[hit]]), np.concatenate([scores, sums[hit]])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
        return list(zip(ids.tolist(), scores.tolist(), strict=True))


def _places(terms: pa.Array, wanted: set[str]) -> dict[str, int]:
    """The places in ``terms`` of those that are ``wanted``; the others, nearly all of a shard, never become Python objects."""
    there = pc.is_in(terms, pa.array(wanted, terms.type))
    return dict(zip(terms.filter(there).to_pylist(), np.flatnonzero(there).tolist(), strict=True))


def _queries(items: DataFrame, index: DataFrame, n_texts: int) -> DataFrame:
    """Stored blocks of items, each with its terms and their weights times repeats.

    Every shard meets every block.  A stored table has as many partitions as its size asks for, while a grouped one
    has one for each shuffle partition, and each of these, also an empty one, would meet each partition of the index in a task of its own.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, x.decode()) for k, text in zip(batch.column("item_id").to_pylist(), texts(batch), strict=True) for x in terms(text)]
            yield pa.record_batch([pa.array([x for x, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.string())], ["item_id", "term"])

    wanted = items.select("item_id", "text").distinct().mapInArrow(split, "item_id long, term string").groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    uses = index.select(F.explode(F.arrays_zip("terms", "uses")).alias("x")).select(F.col("x.terms").alias("term"), F.col("x.uses").alias("uses"))
    uses = uses.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("uses").alias("uses"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_texts) + 2) / (2 * F.col("uses") + 1)))
    known = stored(wanted.join(uses, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", (weight * F.col("repeats")).alias("weight"))).alias("terms")))
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-known.count() // QUERY_ITEMS))))
    return stored(known.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item_id", "terms")).alias("items")).select("items"))


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each of ``items(item_id, text)`` the ``k`` documents of ``docs(doc_id, text)`` that fit best.

    A term weighs ``1000 * ln((2 N + 2) / (2 df + 1))``, rounded down, for ``df`` of ``N`` documents; a document's score sums weight times impact over
    the item's terms with repeats.  The impact grows with the term's uses in the document and falls with the document's length.  Ranks count from 1 and
    ties go to the smaller ``doc_id``.  Scores must fit 64 bits.

    Null and empty texts have no terms: such items get no rows and such documents are never found.  Copies of an item count once, and different texts under
    one ``item_id`` are searched as one.  Repeated documents are all found.  Rows without an id count in the statistics, but documents without one are not returned.
    Further columns are ignored, and an empty side gives no rows.
    """
    docs = docs.select("doc_id", "text")
    size = corpus_size(docs)
    index = build_index(docs, size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: column[at] for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                found, uses = row.pop("terms").values, row.pop("uses").values.to_numpy()
                row = {name: x.as_py() for name, x in row.items()} | {"uses": uses}
                shard = Shard(row, _places(found, {x["term"] for item in row["items"] for x in item["terms"]}))
                rows = [(item["item_id"], *hit) for item in row["items"] for hit in shard.best([(x["term"], x["weight"]) for x in item["terms"]], k)]
                columns = zip(*rows, strict=True) if rows else [()] * 3
                yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["item_id", "doc_id", "score"])

    hits = index.crossJoin(_queries(items, index, size[0])).mapInArrow(search, HIT_SCHEMA)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
