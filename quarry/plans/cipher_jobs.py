"""Shift-cipher jobs over ``cipher_lines`` (doc_name, line_no, value) and the ``word_list`` dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cipher import ALPHABET, ENGLISH_PROFILE
from quarry.functions.text import TOKEN_PATTERN
from quarry.operators import cipher
from quarry.operators.text import char_stats_from_counts
from quarry.sources import files
from quarry.sources.tables import read_table

BY = ["doc_name"]


def _cipher(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cipher_lines")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_list")


def cipher_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the report of upper-cased characters inside tokens."""
    return cipher.letter_report(_cipher(spark, data_dir), "value", BY)


def cipher_letter_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the letters A-Z by falling frequency."""
    report = cipher.letter_report(_cipher(spark, data_dir), "value", BY)
    return cipher.rank_letters(report, BY).select("doc_name", "letter", "occurrences", "rank")


def cipher_rank_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, observed letters beside the expected profile letters of the same rank."""
    ranks = cipher.rank_letters(cipher.letter_report(_cipher(spark, data_dir), "value", BY), BY)
    return cipher.align_by_rank(ranks, cipher.profile_table(spark), BY)


def cipher_shift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the shift that maps E onto the most frequent letter."""
    ranks = cipher.rank_letters(cipher.letter_report(_cipher(spark, data_dir), "value", BY), BY)
    return cipher.estimate_shift(ranks, by=BY)


def cipher_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the 26 keys in trial order."""
    lines = _cipher(spark, data_dir)
    ranks = cipher.rank_letters(cipher.letter_report(lines, "value", BY), BY)
    alignment = cipher.align_by_rank(ranks, cipher.profile_table(spark), BY)
    return cipher.candidate_keys(alignment, lines.select("doc_name").distinct(), BY)


def cipher_key_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and key, the distinct words that decode to dictionary words."""
    return cipher.key_hits(_cipher(spark, data_dir), "value", _dictionary(spark, data_dir), BY)


def crack_cipher_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every file's key and decode all its lines (key -1 and null text when none is found)."""
    return cipher.crack_corpus(_cipher(spark, data_dir), "value", _dictionary(spark, data_dir), BY)


def cipher_decode_fixed_key(spark: SparkSession, data_dir: str, key: int = 13) -> DataFrame:
    """Decode every line with one given key."""
    return cipher.decode_corpus(_cipher(spark, data_dir), "value", key).select("doc_name", "line_no", "value")


def cipher_encode_corpus(spark: SparkSession, data_dir: str, key: int = 3) -> DataFrame:
    """Encipher the plain corpus with one key."""
    plain = read_table(spark, data_dir, "corpus_lines")
    return cipher.encode_corpus(plain, "value", key).select("doc_name", "line_no", "value")


def run_crack_job(
    spark: SparkSession,
    lines: DataFrame,
    dictionary: DataFrame,
    out_dir: str,
    supplied: DataFrame | None = None,
    mode: str = "error",
) -> DataFrame:
    """The whole recovery job with its files.

    Writes each file's letter report as CSV (one folder per file), each decoded
    file as text lines in line order, and the table of chosen keys; files whose
    key is -1 are listed in that table instead of failing the job.  Returns the
    chosen keys as read back from storage.
    """
    spellings = cipher.stored_spellings(lines, "value", BY)
    report = char_stats_from_counts(spellings, "upper", BY, "letter")
    files.write_frequency_csv(report, f"{out_dir}/letter_reports", key="letter", partition_by=BY, mode=mode)
    keys = cipher.find_keys(lines, "value", dictionary, BY, supplied=supplied, spellings=spellings)
    keys.write.mode(mode).parquet(f"{out_dir}/keys")
    keys = spark.read.parquet(f"{out_dir}/keys")
    decoded = lines.join(keys.where(F.col("key") >= 0).select("doc_name", "key"), BY)
    decoded = cipher.decode_corpus(decoded, "value", F.col("key"))
    files.write_lines(decoded, "value", f"{out_dir}/decoded", order_by=["line_no"], partition_by=BY, mode=mode)
    return keys


# The same results in SQL, as an independent check.
_PAT = TOKEN_PATTERN.replace("'", "''")
_AZ2 = ALPHABET + ALPHABET
# DuckDB's upper() uses simple case mapping; these are the full mappings found in the corpora.
_UPPER = "upper(replace(replace({0}, 'ß', 'SS'), 'ﬁ', 'FI'))"

KEY_SEARCH_CTES = f"""
t AS (SELECT doc_name, unnest(regexp_extract_all(value, '{_PAT}')) AS tok FROM cipher_lines),
ch AS (SELECT doc_name, unnest(string_split(tok, '')) AS c FROM t),
g AS (SELECT doc_name, upper(c) AS letter, c, count(*) AS n FROM ch GROUP BY ALL),
rep AS (SELECT doc_name, letter, sum(n) AS occ, string_agg(c, ',' ORDER BY c) AS reps FROM g GROUP BY ALL),
rk AS (SELECT doc_name, letter, occ::BIGINT AS occurrences,
              (row_number() OVER (PARTITION BY doc_name ORDER BY occ DESC, letter))::INTEGER AS rank
       FROM rep WHERE regexp_matches(letter, '^[A-Z]$')),
prof AS (SELECT i::INTEGER AS rank, substr('{ENGLISH_PROFILE}', i, 1) AS expected FROM range(1, 27) r(i)),
al AS (SELECT rk.doc_name, rk.rank, rk.letter AS observed, prof.expected, rk.occurrences,
              abs(ascii(rk.letter) - ascii(prof.expected))::INTEGER AS distance
       FROM rk JOIN prof USING (rank)),
docs AS (SELECT DISTINCT doc_name FROM cipher_lines),
fs AS (SELECT doc_name, distance AS key, min(rank) AS first_rank FROM al GROUP BY ALL),
cand AS (SELECT d.doc_name, k.key::INTEGER AS key,
                (row_number() OVER (PARTITION BY d.doc_name ORDER BY fs.first_rank NULLS LAST, k.key))::INTEGER AS priority
         FROM docs d CROSS JOIN (SELECT range AS key FROM range(26)) k
         LEFT JOIN fs ON fs.doc_name = d.doc_name AND fs.key = k.key),
words AS (SELECT DISTINCT doc_name, upper(tok) AS word FROM t),
dict AS (SELECT DISTINCT word FROM word_list),
trial AS (SELECT w.doc_name, k.key::INTEGER AS key,
                 lower(translate(w.word, '{ALPHABET}', substr('{_AZ2}', ((26 - k.key) % 26) + 1, 26))) AS plain
          FROM words w CROSS JOIN (SELECT range AS key FROM range(26)) k),
hitc AS (SELECT doc_name, key, count(*) AS hits FROM trial WHERE plain IN (SELECT word FROM dict) GROUP BY ALL),
hits AS (SELECT wd.doc_name, k.key::INTEGER AS key, coalesce(h.hits, 0)::BIGINT AS hits
         FROM (SELECT DISTINCT doc_name FROM words) wd CROSS JOIN (SELECT range AS key FROM range(26)) k
         LEFT JOIN hitc h ON h.doc_name = wd.doc_name AND h.key = k.key),
chosen AS (SELECT d.doc_name, coalesce(c.key, -1)::INTEGER AS key FROM docs d LEFT JOIN
           (SELECT doc_name, arg_min(key, priority) AS key FROM cand JOIN hits USING (doc_name, key)
            WHERE hits >= 5 GROUP BY doc_name) c USING (doc_name))
"""

CIPHER_LETTER_REPORT_SQL = f"""WITH {KEY_SEARCH_CTES}
SELECT doc_name, letter, occ / sum(occ) OVER (PARTITION BY doc_name) AS percentage, occ::BIGINT AS occurrences,
       reps AS representations FROM rep
"""

CIPHER_LETTER_RANKS_SQL = f"WITH {KEY_SEARCH_CTES} SELECT doc_name, letter, occurrences, rank FROM rk"

CIPHER_RANK_ALIGNMENT_SQL = f"WITH {KEY_SEARCH_CTES} SELECT doc_name, rank, observed, expected, occurrences, distance FROM al"

CIPHER_SHIFT_ESTIMATE_SQL = f"""WITH {KEY_SEARCH_CTES}
SELECT doc_name, letter AS top, (((ascii(letter) - 69) % 26 + 26) % 26)::INTEGER AS shift FROM rk WHERE rank = 1
"""

CIPHER_CANDIDATE_KEYS_SQL = f"WITH {KEY_SEARCH_CTES} SELECT doc_name, priority, key FROM cand"

CIPHER_KEY_HITS_SQL = f"WITH {KEY_SEARCH_CTES} SELECT doc_name, key, hits FROM hits"

CRACK_CIPHER_CORPUS_SQL = f"""WITH {KEY_SEARCH_CTES}
SELECT l.doc_name, l.line_no, c.key,
       CASE WHEN c.key >= 0 THEN translate({_UPPER.format('l.value')}, '{ALPHABET}',
            substr('{_AZ2}', ((26 - c.key) % 26) + 1, 26)) END AS value
FROM cipher_lines l JOIN chosen c USING (doc_name)
"""

CIPHER_DECODE_FIXED_KEY_SQL = f"""
SELECT doc_name, line_no, translate({_UPPER.format('value')}, '{ALPHABET}', substr('{_AZ2}', 14, 26)) AS value
FROM cipher_lines
"""

CIPHER_ENCODE_CORPUS_SQL = f"""
SELECT doc_name, line_no, translate({_UPPER.format('value')}, '{ALPHABET}', substr('{_AZ2}', 4, 26)) AS value
FROM corpus_lines
"""


def cipher_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose key search found no key, with the key that came closest and its dictionary hits."""
    lines = _cipher(spark, data_dir)
    dictionary = _dictionary(spark, data_dir)
    spellings = cipher.stored_spellings(lines, "value", BY)
    hits = cipher.key_hits(lines, "value", dictionary, BY, spellings=spellings).checkpoint()
    keys = cipher.find_keys(lines, "value", dictionary, BY, spellings=spellings, hits=hits)
    best = hits.groupBy("doc_name").agg(
        F.max_by(F.struct("key", "hits"), F.struct(F.col("hits"), -F.col("key"))).alias("b")
    )
    failed = keys.where(F.col("key") < 0).select("doc_name")
    return failed.join(best, "doc_name", "left").select(
        "doc_name",
        F.col("b.key").alias("best_key"),
        F.coalesce(F.col("b.hits"), F.lit(0)).cast("long").alias("best_hits"),
    )
