"""Word and character statistics over the ``corpus_lines`` table (doc_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import in_fraction
from quarry.functions.text import TOKEN_PATTERN, strip_whitespace
from quarry.operators import relational, text
from quarry.session import checkpoint_root
from quarry.sources import files
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def word_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased word: share of all tokens, occurrences and sorted, comma-joined spellings."""
    return text.word_stats(_lines(spark, data_dir), "value", case="lower")


def char_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased character inside tokens: share, occurrences and original forms."""
    return text.char_stats(_lines(spark, data_dir), "value", case="lower")


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tokens and total token characters of the corpus (one row)."""
    return text.corpus_totals(_lines(spark, data_dir), "value")


def raw_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive count of pieces split at single spaces, the empty piece included."""
    return text.word_count(_lines(spark, data_dir), "value")


def doc_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word report computed separately for every file (doc_name)."""
    return text.word_stats(_lines(spark, data_dir), "value", case="lower", by=["doc_name"])


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word, numbered from 1."""
    stats = text.word_stats(_lines(spark, data_dir), "value")
    ranked = text.top_k(stats, [F.desc("occurrences"), F.asc("word")], k)
    return ranked.select(F.col("position").cast("int"), "word", "occurrences", "percentage")


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct lower-cased words."""
    return text.distinct_words(_lines(spark, data_dir), "value")


def dictionary_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus words that equal a dictionary entry as stored, with their occurrences."""
    stats = text.word_stats(_lines(spark, data_dir), "value").select("word", "occurrences")
    return text.known_words(stats, "word", read_table(spark, data_dir, "word_list"))


def word_stats_from_text(spark: SparkSession, path: str) -> DataFrame:
    """The word report of plain text files, read line by line."""
    return text.word_stats(files.read_lines(spark, path), "value")


def line_contains(spark: SparkSession, data_dir: str, needle: str = "hif") -> DataFrame:
    """Lines containing ``needle``, case-sensitive."""
    return relational.filter_contains(_lines(spark, data_dir), "value", needle)


def line_regex_match(spark: SparkSession, data_dir: str, pattern: str = "[0-9]{4}") -> DataFrame:
    """Lines in which ``pattern`` matches anywhere."""
    return relational.filter_regex(_lines(spark, data_dir), "value", pattern)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its file, line and 1-based position."""
    return text.tokenize(_lines(spark, data_dir), "value", keep=["doc_name", "line_no"])


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with surrounding white space removed and lower-cased; null stays null."""
    lines = _lines(spark, data_dir)
    return lines.select("doc_name", "line_no", F.lower(strip_whitespace("value")).alias("value"))


def line_count_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per file, blank, null and repeated lines included."""
    return _lines(spark, data_dir).groupBy("doc_name").agg(F.count(F.lit(1)).alias("lines"))


def keyed_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A repeatable sample of lines chosen by the MD5 bucket of 'doc_name#line_no'."""
    lines = _lines(spark, data_dir)
    key = F.concat(F.col("doc_name"), F.lit("#"), F.col("line_no").cast("string"))
    return lines.where(in_fraction(key, fraction, seed))


def even_line_numbers(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Lines whose line number is a multiple of ``n``."""
    return relational.filter_multiples(_lines(spark, data_dir), "line_no", n)


def approx_distinct_words_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct lower-cased words of each file."""
    return text.approx_distinct_words(_lines(spark, data_dir), "value", by=["doc_name"])


def write_word_reports(spark: SparkSession, lines: DataFrame, out_dir: str, col: str = "value", mode: str = "error") -> DataFrame:
    """The whole word-statistics job: word and character reports as CSV and JSON, plus corpus totals.

    ``lines`` is any table of text lines, for example ``read_lines`` over a
    folder of text files; they are tokenized once.  Returns the totals row.
    """
    checkpoint_root(spark)
    spellings = text.token_counts(lines, col).checkpoint()
    words = text.word_stats_from_counts(spellings)
    chars = text.char_stats_from_counts(spellings)
    files.write_frequency_csv(words, f"{out_dir}/words_csv", key="word", mode=mode)
    files.write_frequency_csv(chars, f"{out_dir}/letters_csv", key="letter", mode=mode)
    files.write_frequency_json(words, f"{out_dir}/words_json", key="word", mode=mode)
    files.write_frequency_json(chars, f"{out_dir}/letters_json", key="letter", mode=mode)
    totals = text.corpus_totals_from_counts(spellings)
    totals.write.mode(mode).json(f"{out_dir}/totals_json")
    return spark.read.schema("total_tokens bigint, total_chars bigint").json(f"{out_dir}/totals_json")


# The same results in SQL over the tables as views, used as an independent check.
_SQL_PATTERN = TOKEN_PATTERN.replace("'", "''")
_TOKENS = f"regexp_extract_all(value, '{_SQL_PATTERN}')"

WORD_STATS_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS tok FROM corpus_lines),
c AS (SELECT lower(tok) AS word, tok, count(*) AS n FROM t GROUP BY 1, 2)
SELECT word, sum(n) / (SELECT sum(n) FROM c) AS percentage, sum(n)::BIGINT AS occurrences,
       string_agg(tok, ',' ORDER BY tok) AS representations
FROM c GROUP BY word
"""

CHAR_STATS_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS tok FROM corpus_lines),
ch AS (SELECT unnest(string_split(tok, '')) AS c FROM t),
g AS (SELECT lower(c) AS letter, c, count(*) AS n FROM ch GROUP BY 1, 2)
SELECT letter, sum(n) / (SELECT sum(n) FROM g) AS percentage, sum(n)::BIGINT AS occurrences,
       string_agg(c, ',' ORDER BY c) AS representations
FROM g GROUP BY letter
"""

CORPUS_TOTALS_SQL = f"""
SELECT coalesce(sum(len({_TOKENS})), 0)::BIGINT AS total_tokens,
       coalesce(sum(length(array_to_string({_TOKENS}, ''))), 0)::BIGINT AS total_chars
FROM corpus_lines WHERE value IS NOT NULL
"""

RAW_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM corpus_lines WHERE value IS NOT NULL)
GROUP BY word
"""

DOC_WORD_STATS_SQL = f"""
WITH t AS (SELECT doc_name, unnest({_TOKENS}) AS tok FROM corpus_lines),
c AS (SELECT doc_name, lower(tok) AS word, tok, count(*) AS n FROM t GROUP BY 1, 2, 3),
w AS (SELECT doc_name, word, sum(n) AS occ, string_agg(tok, ',' ORDER BY tok) AS reps FROM c GROUP BY 1, 2)
SELECT doc_name, word, occ / sum(occ) OVER (PARTITION BY doc_name) AS percentage,
       occ::BIGINT AS occurrences, reps AS representations
FROM w
"""

TOP_WORDS_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS tok FROM corpus_lines),
w AS (SELECT lower(tok) AS word, count(*) AS n FROM t GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS position, word, n::BIGINT AS occurrences,
       n / (SELECT sum(n) FROM w) AS percentage
FROM w ORDER BY n DESC, word LIMIT 10
"""

DISTINCT_WORD_COUNT_SQL = f"""
SELECT count(DISTINCT lower(tok))::BIGINT AS distinct_words
FROM (SELECT unnest({_TOKENS}) AS tok FROM corpus_lines)
"""

DICTIONARY_WORD_HITS_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS tok FROM corpus_lines)
SELECT lower(tok) AS word, count(*)::BIGINT AS occurrences FROM t
WHERE lower(tok) IN (SELECT word FROM word_list)
GROUP BY 1
"""

LINE_CONTAINS_SQL = "SELECT doc_name, line_no, value FROM corpus_lines WHERE contains(value, 'hif')"

LINE_REGEX_MATCH_SQL = "SELECT doc_name, line_no, value FROM corpus_lines WHERE regexp_matches(value, '[0-9]{4}')"

TOKENIZE_LINES_SQL = f"""
SELECT doc_name, line_no, (generate_subscripts(toks, 1))::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT doc_name, line_no, {_TOKENS} AS toks FROM corpus_lines)
"""

NORMALIZE_LINES_SQL = r"""
SELECT doc_name, line_no,
       lower(regexp_replace(regexp_replace(value, '^[ \t\n\r\f\x0B]+', ''), '[ \t\n\r\f\x0B]+$', '')) AS value
FROM corpus_lines
"""

LINE_COUNT_PER_DOC_SQL = "SELECT doc_name, count(*)::BIGINT AS lines FROM corpus_lines GROUP BY doc_name"

KEYED_LINE_SAMPLE_SQL = """
SELECT doc_name, line_no, value FROM corpus_lines
WHERE ('0x' || substr(md5('42:' || doc_name || '#' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT < 0.05 * 4294967296
"""

EVEN_LINE_NUMBERS_SQL = "SELECT doc_name, line_no, value FROM corpus_lines WHERE line_no % 2 = 0"


def page_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word report per URL (fetches of one URL together) of ``pages`` (page_id, url, html), markup tokenized as text."""
    pages = read_table(spark, data_dir, "pages")
    return text.word_stats(pages, "html", case="lower", by=["url"])


PAGE_WORD_STATS_SQL = f"""
WITH t AS (SELECT url, unnest(regexp_extract_all(html, '{_SQL_PATTERN}')) AS tok FROM pages),
c AS (SELECT url, lower(tok) AS word, tok, count(*) AS n FROM t GROUP BY 1, 2, 3),
w AS (SELECT url, word, sum(n) AS occ, string_agg(tok, ',' ORDER BY tok) AS reps FROM c GROUP BY 1, 2)
SELECT url, word, occ / sum(occ) OVER (PARTITION BY url) AS percentage, occ::BIGINT AS occurrences, reps AS representations
FROM w
"""
