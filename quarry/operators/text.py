"""Text statistics over a table of lines: tokens, word and character frequency reports.

Every measure is computed with ``by`` group keys (for example one report per
file), and with no keys for the whole corpus.  The aggregations are two-stage:
first distinct (group, spelling) pairs with counts, which Spark combines on the
map side before the shuffle, then the small table of spellings is folded into
words.  A hot file or a very frequent word therefore never moves its raw
tokens through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import TOKEN_PATTERN, characters, fold_case, space_pieces, tokens


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def share_of_total(
    df: DataFrame, col: str, by: Sequence[str] = (), out: str = "percentage", parts: DataFrame | None = None, part: str = "n"
) -> DataFrame:
    """Add ``out`` = ``col`` divided by its total, over the whole table or within each ``by`` group.

    The whole-table total is a scalar subquery (computed once, inlined as a
    value); per-group totals are summed map-side and joined, so a large group is not gathered in one task.
    If ``df`` was itself summed up from column ``part`` of ``parts``, group totals are taken from there, which saves summing it up twice.
    """
    if by:
        keys = [f"_of_{k}" for k in by]
        source, summed = (df, col) if parts is None else (parts, part)
        totals = source.groupBy(*[F.col(k).alias(n) for k, n in zip(by, keys)]).agg(F.sum(summed).alias("_total"))
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(by, keys)])
        shares = df.join(totals, same).withColumn(out, F.try_divide(F.col(col).cast("double"), F.col("_total").cast("double")))
        return shares.drop("_total", *keys)
    total = df.select(F.sum(col)).scalar()
    return df.withColumn(out, F.try_divide(F.col(col).cast("double"), total.cast("double")))


def tokenize(df: DataFrame, col: str, keep: Sequence[str] = (), pattern: str = TOKEN_PATTERN) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (1-based) and ``token``."""
    return df.select(
        *_cols(keep), F.posexplode(tokens(col, pattern)).alias("pos", "token")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def token_counts(df: DataFrame, col: str, by: Sequence[str] = (), pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Distinct spellings with their counts: ``(by..., token, n)``."""
    return (
        df.select(*_cols(by), F.explode(tokens(col, pattern)).alias("token"))
        .groupBy(*by, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _fold_report(counts: DataFrame, item: str, key: str, case: str, by: Sequence[str]) -> DataFrame:
    """Fold ``(by, item, n)`` spelling counts into a frequency report keyed by ``key``."""
    report = counts.groupBy(*by, fold_case(item, case).alias(key)).agg(
        F.sum("n").alias("occurrences"),
        F.array_join(F.sort_array(F.collect_list(item)), ",").alias("representations"),
    )
    report = share_of_total(report, "occurrences", by, parts=counts)
    return report.select(*by, key, "percentage", "occurrences", "representations")


def word_stats(
    df: DataFrame, col: str, case: str = "lower", by: Sequence[str] = (), pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """Per case-folded word: occurrences, its distinct spellings (sorted, comma-joined), share of all tokens."""
    return word_stats_from_counts(token_counts(df, col, by, pattern), case, by)


def word_stats_from_counts(spellings: DataFrame, case: str = "lower", by: Sequence[str] = ()) -> DataFrame:
    """``word_stats`` from ``(by..., token, n)`` spelling counts."""
    return _fold_report(spellings, "token", "word", case, by)


def char_stats(
    df: DataFrame,
    col: str,
    case: str = "lower",
    by: Sequence[str] = (),
    key: str = "letter",
    pattern: str = TOKEN_PATTERN,
) -> DataFrame:
    """Per case-folded character inside tokens: occurrences, original forms, share of all token characters.

    Characters are taken from the distinct spellings and weighted by their
    counts, so each distinct token is split into characters once.
    """
    return char_stats_from_counts(token_counts(df, col, by, pattern), case, by, key)


def char_stats_from_counts(
    spellings: DataFrame, case: str = "lower", by: Sequence[str] = (), key: str = "letter"
) -> DataFrame:
    """``char_stats`` from ``(by..., token, n)`` spelling counts, so one tokenization can feed several reports."""
    chars = (
        spellings.select(*_cols(by), F.explode(characters("token")).alias("ch"), "n")
        .groupBy(*by, "ch")
        .agg(F.sum("n").alias("n"))
    )
    return _fold_report(chars, "ch", key, case, by)


def corpus_totals(df: DataFrame, col: str, by: Sequence[str] = (), pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Total tokens and total token characters; one row (zeros for empty input) without ``by``."""
    toks = tokens(col, pattern)
    n_tokens = F.when(F.col(col).isNotNull(), F.size(toks))
    n_chars = F.when(F.col(col).isNotNull(), F.length(F.array_join(toks, "")))
    aggs = [
        F.coalesce(F.sum(n_tokens), F.lit(0)).cast("long").alias("total_tokens"),
        F.coalesce(F.sum(n_chars), F.lit(0)).cast("long").alias("total_chars"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def corpus_totals_from_counts(spellings: DataFrame) -> DataFrame:
    """``corpus_totals`` of the whole corpus from ``(token, n)`` spelling counts."""
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    return spellings.agg(total(F.col("n")).alias("total_tokens"), total(F.col("n") * F.length("token")).alias("total_chars"))


def word_count(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Case-sensitive count of single-space-separated pieces; the empty piece counts too."""
    return (
        df.select(*_cols(by), F.explode(space_pieces(col)).alias("word"))
        .groupBy(*by, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distinct_words(df: DataFrame, col: str, case: str = "lower", pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Number of distinct case-folded words (0 without tokens), as one row."""
    spellings = token_counts(df, col, (), pattern)
    words = spellings.select(fold_case("token", case).alias("word")).distinct()
    return words.agg(F.count(F.lit(1)).alias("distinct_words"))


def approx_distinct_words(
    df: DataFrame, col: str, by: Sequence[str], case: str = "lower", rsd: float = 0.02, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """HyperLogLog++ estimate of distinct case-folded words per group, merged map-side.

    ``rsd=0.02`` keeps about 3 KB of registers per group in the aggregation
    buffer (Spark's sketch is dense) and puts a 10% error at about six
    standard errors; small groups are counted almost exactly.
    """
    return (
        df.select(*_cols(by), F.explode(tokens(col, pattern)).alias("token"))
        .groupBy(*by)
        .agg(F.approx_count_distinct(fold_case("token", case), rsd).alias("distinct_words"))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must include a tie-break), numbered from 1.

    Without groups Spark plans this as a top-k (``TakeOrderedAndProject``)
    that keeps only ``k`` rows per task; with groups the window is cut early
    by ``WindowGroupLimit``.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    if by:
        return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def known_words(words: DataFrame, col: str, dictionary: DataFrame, dict_col: str = "word") -> DataFrame:
    """Rows whose ``col`` equals a dictionary entry exactly (semi-join; duplicate entries do not multiply)."""
    entries = dictionary.select(F.col(dict_col).alias("__entry")).distinct()
    return words.join(entries, F.col(col) == F.col("__entry"), "left_semi")


def hashtags(text: Column) -> Column:
    """Lower-cased pieces of the text that start with '#'; trailing punctuation stays."""
    pieces = space_pieces(text)
    return F.transform(F.filter(pieces, lambda p: p.startswith("#")), lambda p: F.lower(p))


def hashtag_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each lower-cased hashtag (split at single spaces, pieces starting with '#')."""
    return (
        df.select(*_cols(by), F.explode(hashtags(F.col(col))).alias("tag"))
        .groupBy(*by, "tag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def split_tokens(df: DataFrame, col: str, sep: str = " ", keep: Sequence[str] = ()) -> DataFrame:
    """One row per piece of ``col`` split at the literal ``sep``; empty pieces are kept."""
    import re

    return df.select(*_cols(keep), F.explode(F.split(F.col(col), re.escape(sep), -1)).alias("token"))


def token_characters(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per character of each value of ``col``."""
    return df.select(*_cols(keep), F.explode(characters(col)).alias("character")).where(F.col("character") != "")
