"""Shift-cipher key recovery over a corpus table, one key per group (for example per file).

The search is one plan: letter frequencies give each group a trial order of
the 26 keys, the dictionary is enciphered under all 26 keys and joined with
the distinct words, and the first key in trial order that reaches the hit
threshold wins.  So the corpus, which grows, is never expanded by key.  Nothing is sampled and nothing passes
through the driver; the chosen keys are a small table joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.cipher import ENGLISH_PROFILE, all_shifts, decode, encode
from quarry.functions.text import TOKEN_PATTERN
from quarry.operators.text import char_stats, char_stats_from_counts, token_counts
from quarry.session import checkpoint_root


def _all_keys() -> Column:
    """The 26 possible keys as an array column."""
    return F.sequence(F.lit(0), F.lit(25))


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def encode_corpus(df: DataFrame, col: str, key: Column | int) -> DataFrame:
    """Replace ``col`` by its enciphered form: upper-cased, letters moved forward by ``key`` (mod 26)."""
    return df.withColumn(col, encode(F.col(col), key))


def decode_corpus(df: DataFrame, col: str, key: Column | int) -> DataFrame:
    """Replace ``col`` by its deciphered form: upper-cased, letters moved back by ``key`` (mod 26)."""
    return df.withColumn(col, decode(F.col(col), key))


def letter_report(lines: DataFrame, col: str, by: Sequence[str] = (), pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Frequency report of upper-cased characters inside tokens, per group."""
    return char_stats(lines, col, case="upper", by=by, key="letter", pattern=pattern)


def rank_letters(report: DataFrame, by: Sequence[str] = (), count_col: str = "occurrences") -> DataFrame:
    """Keep letters A-Z (either case in the report) and number them by falling count, ties by letter.

    The window holds at most 26 rows per group.
    """
    letters = report.select(*_cols(by), F.upper("letter").alias("letter"), F.col(count_col).alias("occurrences"))
    letters = letters.where(F.col("letter").rlike("^[A-Z]$"))
    w = Window.partitionBy(*by).orderBy(F.desc("occurrences"), F.asc("letter"))
    return letters.withColumn("rank", F.row_number().over(w).cast("int"))


def profile_table(spark, profile: str = ENGLISH_PROFILE) -> DataFrame:
    """The expected letter order as ``(rank, expected)``; 26 rows at most."""
    return spark.createDataFrame([(i + 1, ch) for i, ch in enumerate(profile)], "rank int, expected string")


def align_by_rank(ranks: DataFrame, profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair the i-th observed letter with the i-th expected one; ``distance`` is the absolute code difference."""
    joined = ranks.join(F.broadcast(profile), "rank")
    return joined.select(
        *_cols(by),
        "rank",
        F.col("letter").alias("observed"),
        "expected",
        "occurrences",
        F.abs(F.ascii("letter") - F.ascii("expected")).cast("int").alias("distance"),
    )


def estimate_shift(ranks: DataFrame, profile: str = ENGLISH_PROFILE, by: Sequence[str] = ()) -> DataFrame:
    """The shift mapping the profile's top letter onto the most frequent observed letter (0-25)."""
    top = ranks.where(F.col("rank") == 1)
    shift = F.pmod(F.ascii("letter") - F.lit(ord(profile[0])), F.lit(26)).cast("int")
    return top.select(*_cols(by), F.col("letter").alias("top"), shift.alias("shift"))


def candidate_keys(alignment: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """All 26 keys per group in trial order.

    Distances in rank order, each listed the first time it appears, then the
    keys not yet listed in ascending order.  ``groups`` holds every group key
    (groups without letters get keys 0-25 in order).
    """
    first_seen = alignment.groupBy(*by, F.col("distance").alias("key")).agg(F.min("rank").alias("first_rank"))
    grid = groups.select(*_cols(by), F.explode(_all_keys()).alias("key"))
    ordered = grid.join(first_seen, [*by, "key"], "left")
    w = Window.partitionBy(*by).orderBy(F.asc_nulls_last("first_rank"), F.asc("key"))
    return ordered.select(*_cols(by), F.row_number().over(w).cast("int").alias("priority"), F.col("key").cast("int"))


def key_hits(
    lines: DataFrame,
    col: str,
    dictionary: DataFrame,
    by: Sequence[str],
    dict_col: str = "word",
    pattern: str = TOKEN_PATTERN,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """For each group and key 0-25: how many distinct upper-cased words decode to a dictionary entry.

    Only lower-case entries can match, since decoded words are compared in lower
    case.  Groups with tokens get all 26 keys, zero hits included.
    """
    spellings = spellings if spellings is not None else token_counts(lines, col, by, pattern)
    words = spellings.select(*_cols(by), F.upper("token").alias("word")).distinct()
    entries = dictionary.select(F.col(dict_col).alias("plain")).where(F.lower(F.upper("plain")) == F.col("plain")).distinct()
    enciphered = entries.select(F.posexplode(all_shifts(F.upper("plain"))).alias("key", "word"))
    counts = words.join(enciphered, "word", "left").groupBy(*by, "key").agg(F.count(F.lit(1)).alias("hits"))
    # At most 26 keys for each group, and a null key for words without any match.
    found = counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "hits")))).alias("found"))
    keyed = found.select(*_cols(by), "found", F.explode(_all_keys()).alias("key"))
    return keyed.select(*_cols(by), "key", F.coalesce(F.try_element_at("found", F.col("key")), F.lit(0)).cast("long").alias("hits"))


def stored_spellings(lines: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Spelling counts per group, written once to the checkpoint folder so that several steps share one tokenization."""
    checkpoint_root(lines.sparkSession)
    return token_counts(lines, col, by).checkpoint(eager=True)


def select_key(candidates: DataFrame, hits: DataFrame, groups: DataFrame, by: Sequence[str], min_hits: int = 5) -> DataFrame:
    """The first key in trial order whose hits reach ``min_hits``; key -1 and 0 hits when none does."""
    passing = candidates.join(hits, [*by, "key"]).where(F.col("hits") >= min_hits)
    chosen = passing.groupBy(*by).agg(F.min_by(F.struct("key", "hits"), F.col("priority")).alias("c"))
    return groups.join(chosen, by, "left").select(
        *_cols(by),
        F.coalesce(F.col("c.key"), F.lit(-1)).cast("int").alias("key"),
        F.coalesce(F.col("c.hits"), F.lit(0)).cast("long").alias("hits"),
    )


def find_keys(
    lines: DataFrame,
    col: str,
    dictionary: DataFrame,
    by: Sequence[str],
    profile: str = ENGLISH_PROFILE,
    min_hits: int = 5,
    supplied: DataFrame | None = None,
    spellings: DataFrame | None = None,
    hits: DataFrame | None = None,
) -> DataFrame:
    """The key search end to end: ``(by..., key, hits)`` for every group of ``lines``.

    ``supplied`` optionally gives ``(by..., key)`` for some groups; such a key is
    reduced modulo 26 and replaces the trial order, but must still reach the
    hit threshold.  ``spellings`` and ``hits`` can hand in what ``stored_spellings``
    and ``key_hits`` gave for the same lines.
    """
    spark = lines.sparkSession
    groups = lines.select(*_cols(by)).distinct()
    spellings = spellings if spellings is not None else stored_spellings(lines, col, by)
    ranks = rank_letters(char_stats_from_counts(spellings, "upper", by, "letter"), by)
    alignment = align_by_rank(ranks, profile_table(spark, profile), by)
    candidates = candidate_keys(alignment, groups, by)
    if supplied is not None:
        given = supplied.select(*_cols(by), F.lit(1).alias("priority"), F.pmod(F.col("key"), F.lit(26)).cast("int").alias("key"))
        candidates = candidates.join(given.select(*_cols(by)), by, "left_anti").unionByName(given)
    hits = hits if hits is not None else key_hits(lines, col, dictionary, by, spellings=spellings)
    return select_key(candidates, hits, groups, by, min_hits)


def crack_corpus(
    lines: DataFrame,
    col: str,
    dictionary: DataFrame,
    by: Sequence[str] = ("doc_name",),
    profile: str = ENGLISH_PROFILE,
    min_hits: int = 5,
    supplied: DataFrame | None = None,
    keep: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Find each group's key and decode every line; a failed group gets key -1 and null text."""
    by = list(by)
    keys = find_keys(lines, col, dictionary, by, profile, min_hits, supplied).select(*by, "key")
    joined = lines.join(keys, by)
    plain = F.when(F.col("key") >= 0, decode(F.col(col), F.col("key")))
    return joined.select(*_cols(by), *_cols(keep), "key", plain.alias(col))


def planted_key_check(encoded: DataFrame, planted: DataFrame, col: str, dictionary: DataFrame, by: Sequence[str] = ("doc_name",)) -> DataFrame:
    """Compare the keys found for enciphered groups with the keys they were enciphered with.

    ``planted`` holds ``(by..., planted_key)``; the result has ``found_key`` and
    the hit count of the found key (0 when it is -1).
    """
    by = list(by)
    found = find_keys(encoded, col, dictionary, by)
    return planted.join(found, by, "left").select(
        *_cols(by),
        F.col("planted_key").cast("int"),
        F.coalesce(F.col("key"), F.lit(-1)).cast("int").alias("found_key"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
    )
