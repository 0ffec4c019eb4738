"""Fingerprints that tell how much of a text is left after edits, by order min-hashing.

Every run of ``WORDS`` words of a text is numbered by its earlier occurrences, so that repeats count, and hashed.  The hash deals it to
one of ``BINS`` bins, each of which keeps the ``KEPT`` runs with the smallest hashes.  A bin's signature hashes these in the order in which
they appear in the text.  Texts agree in a bin only if they share its smallest runs in the same order, so moved passages lower the
likeness as well as changed ones.

Everything is done by array functions on one row, without a shuffle, in time proportional to the text but for two sorts of whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS, KEPT, BINS_BITS, SIGNATURE_BITS = 2, 2, 6, 18
#: Very long words are read in pieces.  From Thai on, where many scripts have no spaces, every character stands alone.
WORD_PATTERN = r"[\x21-\u0DFF]{1,16}|\S"


def _bin(mark: Column) -> Column:
    return F.shiftrightunsigned(mark, 64 - BINS_BITS)


def _packed(value: Column, place: Column) -> Column:
    """The low half of a hash, then a place in the text, as one number that sorts by both."""
    return F.shiftleft(value, 32).bitwiseOR(place.cast("long"))


def with_fingerprints(rows: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``, an ``array<int>`` with one signature for each bin that has any words of the whole column ``text``.

    Equal texts have equal fingerprints; so have texts that differ in white space alone.  Null, empty and blank texts have an empty one.  All rows
    and columns are kept, whatever their names; a column named ``out`` is replaced.
    """
    row = F.struct(*(F.col(f"`{x}`") for x in rows.columns if x != out)).alias("row")
    cut = rows.select(row, F.regexp_extract_all(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(WORD_PATTERN), F.lit(0)).alias("words"))

    run = lambda x, k: F.xxhash64(x, *(F.get("words", k + n) for n in range(1, WORDS)))
    count = F.greatest(F.size("words") - WORDS + 1, F.least(F.size("words"), F.lit(1)))
    runs = F.transform(F.slice("words", 1, count), lambda x, k: _packed(run(x, k), k))
    runs = cut.select("row", F.sort_array(runs).alias("runs"))

    # Equal runs now lie next to each other in text order.  Those that repeat the one before them are numbered from 1 on and hashed again.
    value = lambda x: F.shiftright(x, 32)
    again = lambda name: lambda x, k: value(x).eqNullSafe(value(F.get(name, k - 1)))
    split = runs.select("row", F.filter("runs", lambda x, k: ~again("runs")(x, k)).alias("new"), F.filter("runs", again("runs")).alias("old"))
    places = F.when(F.size("old") > 0, F.sequence(F.lit(0), F.size("old") - 1)).otherwise(F.array().cast("array<int>"))
    firsts = split.select("row", "new", "old", F.filter(places, lambda k: ~again("old")(F.get("old", k), k)).alias("first"))
    numbers = F.flatten(F.transform("first", lambda a, k: F.sequence(F.lit(1), F.coalesce(F.get("first", k + 1), F.size("old")) - a)))
    numbered = F.zip_with("old", numbers, lambda x, n: _packed(F.xxhash64(value(x), n), x.bitwiseAND(0xFFFFFFFF)))
    marks = firsts.select("row", F.sort_array(F.concat("new", numbered)).alias("marks"))

    least = marks.select("row", F.filter("marks", lambda x, k: (k < KEPT) | (_bin(F.get("marks", k - KEPT)) != _bin(x))).alias("least"))
    place = lambda x: x.bitwiseAND(0xFFFFFFFF)

    def signature(x: Column, k: Column) -> Column:
        """For the first run of a bin, the signature of all its runs; null for the others."""
        after = F.get("least", k + 1)
        paired = F.coalesce(_bin(after) == _bin(x), F.lit(False))
        both = F.when(~paired, F.xxhash64(value(x))).when(place(x) < place(after), F.xxhash64(value(x), value(after))).otherwise(F.xxhash64(value(after), value(x)))
        own = F.shiftleft(_bin(x), SIGNATURE_BITS).bitwiseOR(F.shiftrightunsigned(both, 64 - SIGNATURE_BITS)).cast("int")
        return F.when((k == 0) | (_bin(F.get("least", k - 1)) != _bin(x)), own)

    return least.select("row.*", F.array_compact(F.transform("least", signature)).alias(out))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, six digits for each signature."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins in which two fingerprints agree, among those that either has; 1 for two empty ones."""
    bins = lambda x: F.transform(x, lambda y: F.shiftright(y, SIGNATURE_BITS))
    used = F.size(F.array_union(bins(a), bins(b)))
    return F.when(used > 0, F.size(F.array_intersect(a, b)) / used).otherwise(1.0)
