"""Phrases whose words occur together far more often than apart, counted in quotient filters.

Words that are too rare to be part of any reported phrase are left out first; the others get ids.  The texts are read in blocks of about a
million words.  Each block counts its sequences of two and three ids in a quotient filter, which is cut into ranges of quotients.
The ranges of all blocks are then merged.  A frequent phrase thus travels once for each block and not once for each occurrence,
and no task holds the words or phrases of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.quotient_filter import QuotientFilter, gathered, spread
from quarry.llm.words import texts
from quarry.operators.components import stored
from quarry.sources.tables import read_table

BLOCK_WORDS = 1 << 20
#: Keys that one merging task should hold, and fewest ranges of keys as a power of two.
RANGE_KEYS, LEAST_RANGE_BITS = 1 << 22, 6
#: Words that share the numbering of their ids.
BUCKET_WORDS = 1 << 16
BLOCK_SCHEMA = "block long, lang string, words array<string>, counts array<long>, places binary"
#: ``.`` stands for every character that ends a piece; it can't be part of a word.
_FOLD = bytes(ord(".") if chr(x) in ".,;:!?\n\v\f\r" else 32 if x == 9 else x + 32 if 65 <= x <= 90 else x for x in range(256))


class _Places(dict):
    """Numbers words in the order in which they appear; the end of a piece is 0."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _blocks(docs: DataFrame) -> DataFrame:
    """The texts of one language at a time, as places in a list of their different words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = TaskContext.get().partitionId() << 32, 0
        found: dict[str, tuple[_Places, list[np.ndarray]]] = {}

        def rows() -> pa.RecordBatch:
            out = []
            for k, (lang, (known, parts)) in enumerate(found.items()):
                places = np.concatenate(parts)
                counts = np.bincount(places, minlength=len(known))
                out.append((number + k, lang, [x.decode("utf-8", "replace") for x in known][1:], counts[1:].tolist(), places.tobytes()))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary())
            columns = zip(*out, strict=True) if out else [()] * len(kinds)
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["block", "lang", "words", "counts", "places"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                known, parts = found.setdefault(lang, (_Places(), []))
                words = (text.translate(_FOLD).replace(b".", b" . ") + b" .").split()
                parts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield rows()
                    number, size, found = number + len(found), 0, {}
        yield rows()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(encode, BLOCK_SCHEMA)


def _numbered(words: DataFrame) -> DataFrame:
    """Add ``id`` to ``words(lang, word, n)``: whole numbers from 1 on, without large gaps."""
    bits = max(0, (words.count() // BUCKET_WORDS).bit_length())
    bucket = F.pmod(F.xxhash64("word", "lang"), F.lit(1 << bits))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word")).cast("long")
    return words.withColumn("bucket", bucket).withColumn("id", F.shiftleft(place, bits) + F.col("bucket")).drop("bucket")


def _filters(blocks: DataFrame, bits: int, range_bits: int) -> DataFrame:
    """The filter of each block, cut into ranges of quotients; ``blocks(places, ids)`` has the ids of the frequent words by place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, ids in zip(batch.column("places"), batch.column("ids"), strict=True):
                words = np.frombuffer(places.as_buffer(), np.int32)
                known = np.zeros(int(words.max(initial=0)) + 1, np.uint64)
                known[ids.values.field("place").to_numpy()] = ids.values.field("id").to_numpy().astype(np.uint64)
                words = np.concatenate([known[words], np.zeros(2, np.uint64)])
                a, b, c = words[:-2], words[1:-1], words[2:]
                two = (a > 0) & (b > 0)
                three = two & (c > 0)
                keys = [np.concatenate([x[two], x[three]]) for x in (a, b)] + [np.concatenate([np.zeros(two.sum(), np.uint64), c[three]])]
                for part, own in QuotientFilter.build(bits, *spread(keys, bits)).ranges(range_bits):
                    yield pa.record_batch([pa.array([part], pa.int64()), pa.array([own.to_bytes()], pa.binary())], ["part", "filter"])

    return blocks.select("places", "ids").mapInArrow(count, "part long, filter binary")


def frequent_phrases(blocks: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(a, b, c, n)``: ids and count of every phrase of two (``c`` is 0) or three words that occurs at least ``least`` times."""
    own = blocks.select("block", "lang", F.posexplode("words").alias("place", "word")).join(words.select("lang", "word", "id"), ["lang", "word"])
    ids = own.groupBy("block").agg(F.collect_list(F.struct((F.col("place") + 1).alias("place"), "id")).alias("ids"))
    largest, total = words.agg(F.max("id"), F.sum("n")).first()
    range_bits = max(LEAST_RANGE_BITS, (2 * (total or 0) // RANGE_KEYS).bit_length())
    bits = max(range_bits, (largest or 0).bit_length())
    filters = _filters(blocks.select("block", "places").join(ids, "block"), bits, range_bits)

    def merge(group: pa.Table) -> pa.Table:
        both = QuotientFilter.merge([QuotientFilter.from_bytes(x) for x in group["filter"].to_pylist()])
        keep = both.counts >= least
        columns = [*gathered(both.quotients[keep], both.remainders[keep], bits), both.counts[keep]]
        return pa.table([x.astype(np.int64) for x in columns], ["a", "b", "c", "n"])

    return filters.groupBy("part").applyInArrow(merge, "a long, b long, c long, n long")


def phrase_collocations(docs: DataFrame, least: int = 10, most: int = 2000, share: int = 50) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of two or three words for each language of ``docs(lang, text)``.

    Words are separated by spaces and tabs, phrases don't cross ``.,;:!?`` and line breaks, and A-Z are lower-cased.  ``a`` counts the phrase, ``l``
    and ``r`` its two parts where it is cut, ``n`` all words of the language.  ``score`` is ``1000000 * a * a / (l * r)``, rounded down, at the cut
    where it is lowest.  Phrases under ``least`` occurrences are left out, and so are those of which at least ``share`` per cent lie in one longer phrase.
    Ranks go by score, then count, then phrase.

    Null ``lang`` is ``und``; null and empty texts have no words.  Repeated rows are all counted, further columns are ignored,
    and a table without frequent phrases gives no rows.
    """
    blocks = stored(_blocks(docs))
    uses = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x")).groupBy("lang", F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("n"))
    uses = stored(uses)
    sizes = uses.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(_numbered(uses.where(F.col("n") >= least)))
    found = stored(frequent_phrases(blocks, words, least))

    pairs, triples = found.where("c = 0").drop("c"), found.where("c > 0")
    part = lambda name, *keys: pairs.select(*(F.col(x).alias(y) for x, y in zip(("a", "b"), keys, strict=True)), F.col("n").alias(name))
    word = lambda key: words.select(F.col("id").alias(key), F.struct("lang", "word", "n").alias(f"word_{key}"))
    triples = triples.join(part("n_ab", "a", "b"), ["a", "b"]).join(part("n_bc", "b", "c"), ["b", "c"])
    longest = triples.select(F.explode(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "n"))).alias("x")).groupBy("x.a", "x.b").agg(F.max("x.n").alias("longer"))
    pairs = pairs.join(longest, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))

    cut = lambda l, r: F.struct(F.col(l).alias("l"), F.col(r).alias("r"))
    pairs = pairs.join(word("a"), "a").join(word("b"), "b").select("n", F.array("word_a", "word_b").alias("w"), F.array(cut("word_a.n", "word_b.n")).alias("cuts"))
    triples = triples.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    named = pairs.unionByName(triples.select("n", F.array("word_a", "word_b", "word_c").alias("w"), F.array(cut("word_a.n", "n_bc"), cut("n_ab", "word_c.n")).alias("cuts")))
    score = "bigint(1000000bd * cast(n as decimal(15)) * cast(n as decimal(15)) div (cast(x.l as decimal(15)) * cast(x.r as decimal(15))))"
    lowest = F.expr(f"array_min(transform(cuts, (x, k) -> struct({score} as score, k, x.l, x.r)))")
    scored = named.select(F.col("w")[0]["lang"].alias("lang"), F.array_join("w.word", " ").alias("phrase"), F.col("n").alias("a"), lowest.alias("cut"))
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    # First the best of each of many groups, so that a large language is not ranked by one task.
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return phrase_collocations(read_table(spark, data_dir, "documents"))
