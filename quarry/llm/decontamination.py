"""Search for benchmark items inside documents, also with words changed, added or left out.

The random-walk embedding of Chakraborty, Goldenberg and Koucky reads a word sequence with a pointer that moves on or stays by
a random bit for each step and word.  Two sequences that differ by few edits soon walk in step again,
so their embeddings agree in most places.  Each repetition draws its own walk and samples a few places of
it as a key.  The number of repetitions follows from the wanted recall.  Candidates are verified by edit distance.

Only windows that hold enough word triples of the benchmark are embedded: an edit breaks at most three triples, so
this rules out no occurrence within the allowed distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.words import folded, mix, sequence_hashes, word_hashes
from quarry.sources.tables import read_table

LEAK_SCHEMA = "doc_id long, item_id long, start long, n_words long, edits long"
GRAM_BITS = 20
SAMPLED = 2
#: Share of embedded places that agree after the largest allowed number of edits; measured in the tests.
AGREEING = 0.6


def edit_fit(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a part of ``text``, and where that part ends.

    Of several equally close parts it is one in the middle, so that a search of what lies before and after it halves the text.
    """
    at = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item):
        below = np.minimum(row + 1, np.concatenate([[k + 1], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(below - at) + at
    ends = np.flatnonzero(row == row.min())
    end = int(ends[np.searchsorted(ends, ends[len(ends) // 2] - len(item) // 2)])  # the first end of that part
    return int(row[end]), end


def passages(item: np.ndarray, text: np.ndarray, most: int) -> Iterator[tuple[int, int, int]]:
    """``(start, words, edits)`` of separate parts of ``text`` within ``most`` edits of ``item``, until none is left."""
    parts = [(0, len(text))]
    while parts:
        low, high = parts.pop()
        if high - low < max(1, len(item) - most):
            continue
        edits, end = edit_fit(item, text[low:high])
        if edits <= most:
            end += low
            _, length = edit_fit(item[::-1], text[max(low, end - len(item) - most) : end][::-1])
            yield end - length, length, edits
            parts += [(low, end - length), (end, high)]


class BenchmarkIndex:
    """Keys of sampled random walks over the items of one block of a benchmark; all texts come lower-cased."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float, recall: float, least_words: int, seed: int = 7):
        self.share = edit_share
        hashed = [(k, word_hashes(text)) for k, text in items]
        self.items = [(k, words) for k, words in hashed if len(words) >= least_words]
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # number of words -> hash of them all -> items
        for k, words in hashed:
            if 0 < len(words) < least_words:
                self.short[len(words)][int(sequence_hashes(words, len(words))[0])].append(k)
        self.short = {n: dict(known) for n, known in self.short.items()}
        self.repeats = math.ceil(math.log(1 - recall) / math.log(1 - AGREEING**SAMPLED))
        self.grams = np.zeros(1 << GRAM_BITS, np.uint64)  # for each hashed triple, a bit per size class
        self.classes: dict[int, tuple[int, int]] = {}  # window length -> fewest triples that any of its items keeps, bit
        self.keys: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        longest = max((len(w) for _, w in self.items), default=0)
        draw = np.random.default_rng(seed)
        self.odd = draw.integers(0, 1 << 63, (2 * longest + 1, self.repeats), np.uint64) * np.uint64(2) + np.uint64(1)
        self.places = draw.random((self.repeats, SAMPLED))
        by_size = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            by_size[min(63, round(math.log(len(words)) / math.log(1.2)))].append(k)
        for bit, members in by_size.items():
            size = max(len(self.items[k][1]) for k in members)
            need = min(len(self.items[k][1]) - 2 - 3 * self.edits(len(self.items[k][1])) for k in members)
            self.classes[size] = max(1, need), bit
            for k in members:
                self.grams[self._slots(self.items[k][1])] |= np.uint64(1 << bit)
                for key in self.embed(self.items[k][1][None, :], size)[0].tolist():
                    self.keys[size][key].append(k)
        self.keys = {size: dict(found) for size, found in self.keys.items()}

    def edits(self, n: int) -> int:
        return int(n * self.share)

    @staticmethod
    def _slots(words: np.ndarray) -> np.ndarray:
        return (sequence_hashes(words, 3) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)

    def embed(self, windows: np.ndarray, size: int) -> np.ndarray:
        """For each window and repetition, the key of the sampled places of its walk of ``2 * size`` steps."""
        n, length = windows.shape
        padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1)
        at = np.zeros((n, self.repeats), np.int64)
        rows = np.arange(n)[:, None]
        wanted = (self.places * 2 * size).astype(np.int64)
        key = np.broadcast_to(np.arange(self.repeats, dtype=np.uint64), (n, self.repeats)).copy()
        for step in range(int(wanted.max()) + 1):
            read = padded[rows, at]
            for place in range(SAMPLED):
                if (hit := wanted[:, place] == step).any():
                    key[:, hit] += mix(read[:, hit] + np.uint64(place + 1))
            at = np.minimum(at + (read * self.odd[step] >> np.uint64(63)).astype(np.int64), length)
        return mix(key)

    def search(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """``(item_id, first word, words, edits)`` of every passage close to an item."""
        words = word_hashes(text)
        slots = self._slots(words)
        triples = self.grams[slots]
        found: list[tuple[int, int, int, int]] = []
        for n, known in self.short.items():
            runs = sequence_hashes(words, n)
            for start in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))).tolist():
                found += [(k, start, n, 0) for k in known[int(runs[start])]]
        if np.count_nonzero(triples) < min((x for x, _ in self.classes.values()), default=1):
            return sorted(found, key=lambda x: (x[1], x[0]))
        for size, (need, bit) in self.classes.items():
            hits = triples >> np.uint64(bit) & np.uint64(1)
            sums = np.concatenate([[0], np.cumsum(hits.astype(np.int64))])
            starts = np.arange(max(1, len(words) - size + self.edits(size) + 1))
            ends = np.minimum(starts + size + self.edits(size) - 2, len(hits))
            starts = starts[sums[np.maximum(ends, starts)] - sums[starts] >= need]
            padded = np.concatenate([words, np.zeros(size, np.uint64)])
            near = defaultdict(list)
            for a in range(0, len(starts), 1000):
                part = starts[a : a + 1000]
                for start, keys in zip(part.tolist(), self.embed(padded[part[:, None] + np.arange(size)], size).tolist(), strict=True):
                    for k in {k for key in keys for k in self.keys[size].get(key, ())}:
                        near[k].append(start)
            for k, at in near.items():
                found += self._verify(k, words, slots, at)
        return sorted(found, key=lambda x: (x[1], x[0]))

    def _verify(self, k: int, words: np.ndarray, slots: np.ndarray, starts: list[int]) -> Iterator[tuple[int, int, int, int]]:
        item_id, item = self.items[k]
        spare = self.edits(len(item))
        margin = spare + len(item) // 4
        groups = np.split(np.array(starts), np.flatnonzero(np.diff(starts) > len(item) + 2 * margin) + 1)  # their regions don't overlap
        for group in groups:
            low = max(0, int(group[0]) - margin)
            high = int(group[-1]) + len(item) + margin
            if np.isin(self._slots(item), slots[low:high]).sum() < len(item) - 2 - 3 * spare:
                continue
            for start, length, edits in passages(item, words[low:high], spare):
                yield item_id, low + start, length, edits


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, recall: float = 0.99, least_words: int = 8, block_items: int = 20_000) -> DataFrame:
    """``(doc_id, item_id, start, n_words, edits)`` for each passage of ``docs`` that is close to a benchmark item.

    Close means at most ``edit_share`` times the item's number of words inserted, deleted or replaced, with letters lower-cased.  ``recall`` is
    the target for passages with the most edits allowed; unchanged ones are always found.  Items under ``least_words``
    words match only unchanged, with 0 edits.  Null and empty texts match nothing on either side.  Repeated rows are all reported.  Further columns are ignored.

    The index of ``block_items`` items goes to every task; a larger benchmark takes one pass over ``docs`` for each block.
    """
    docs = docs.select("doc_id", "text")
    # From an Arrow table, since a list would start further Python workers on the executors.
    found = docs.sparkSession.createDataFrame(pa.table([pa.array([], pa.int64())] * 5, ["doc_id", "item_id", "start", "n_words", "edits"]))
    block: list[tuple[int, bytes]] = []

    def scan(index: BenchmarkIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(), folded(batch), strict=True) for leak in index.search(text)]
                columns = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "start", "n_words", "edits"])

        return docs.mapInArrow(search, LEAK_SCHEMA)

    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text.lower().encode()))
        if len(block) == block_items:
            found, block = found.unionByName(scan(BenchmarkIndex(block, edit_share, recall, least_words))), []
    return found.unionByName(scan(BenchmarkIndex(block, edit_share, recall, least_words))) if block else found


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that repeats a benchmark item, with at most a fifth of its words changed."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
