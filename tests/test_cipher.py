import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.cipher import decode, encode
from quarry.operators import cipher
from quarry.plans import cipher_jobs
from tests.conftest import data_root
from tests.helpers import assert_same_as_sql

LINES = "doc_name string, line_no bigint, value string"

# A made-up plain text and dictionary for the key search tests.
PLAIN = [
    "the quick brown fox jumps over the lazy dog near the river bank",
    "every morning the baker opens the shop and sells fresh bread to the town",
    "a letter arrived at the station before noon and nobody read it until evening",
    "the sailors repaired the rope while the captain studied the map of the coast",
]
DICTIONARY = sorted({w for line in PLAIN for w in line.split()}) + ["Capitalised"]


@pytest.mark.parametrize("key", [0, 1, 13, 22, 23, 24, 25, -1, 29, -13, 39])
def test_decode_undoes_encode(spark, key):
    df = spark.createDataFrame([("Hello, World! ß 123 é",)], "s string")
    row = df.select(encode(F.col("s"), key).alias("e")).select(decode(F.col("e"), key).alias("d"), "e").first()
    assert row.d == "HELLO, WORLD! SS 123 É"
    if key % 26 == 0:
        assert row.e == row.d


def test_known_shifts(spark):
    df = spark.createDataFrame([("CREVBQ", 13), ("HVVTLBHG", 19), ("YFCN", 5)], "s string, k int")
    got = [r.d for r in df.select(decode(F.col("s"), F.col("k")).alias("d")).collect()]
    assert got == ["PERIOD", "OCCASION", "TAXI"]


def _enciphered(spark, keys):
    rows = []
    for doc, key in keys.items():
        for i, line in enumerate(PLAIN):
            rows.append((doc, i + 1, line))
    df = spark.createDataFrame(rows, LINES)
    key_col = F.create_map(*[x for d, k in keys.items() for x in (F.lit(d), F.lit(k))])[F.col("doc_name")]
    return df.withColumn("value", encode(F.col("value"), key_col))


def test_planted_keys_are_found(spark):
    keys = {"a": 0, "b": 3, "c": 22, "d": 25}
    enc = _enciphered(spark, keys)
    dictionary = spark.createDataFrame([(w,) for w in DICTIONARY], "word string")
    found = {r.doc_name: r.key for r in cipher.find_keys(enc, "value", dictionary, ["doc_name"]).collect()}
    assert found == keys
    decoded = cipher.crack_corpus(enc, "value", dictionary).where("doc_name = 'b' AND line_no = 1").first()
    assert decoded.value == PLAIN[0].upper()


def test_no_hits_gives_minus_one_and_null_text(spark):
    # Made-up noise lines with no dictionary words under any key.
    df = spark.createDataFrame([("noise", 1, "QXZV QXZV JJJ"), ("empty", 1, "12 34 !!")], LINES)
    dictionary = spark.createDataFrame([("the",)], "word string")
    rows = {r.doc_name: r for r in cipher.crack_corpus(df, "value", dictionary).collect()}
    assert rows["noise"].key == -1 and rows["noise"].value is None
    assert rows["empty"].key == -1


def test_key_hits_count_distinct_words_for_every_key(spark):
    df = spark.createDataFrame([("a", 1, "Dog dog DOG eph-1 x"), ("b", 1, "12"), ("c", 1, "..."), (None, 1, "cat")], LINES)
    dictionary = spark.createDataFrame([("dog",), ("dog",), ("Cat",), ("cat",), ("straße",), ("dog-1",), (None,)], "word string")
    hits = cipher.key_hits(df, "value", dictionary, ["doc_name"]).collect()
    assert sorted((str(r.doc_name), r.key) for r in hits) == sorted((d, k) for d in ("a", "b", "None") for k in range(26))
    # "eph-1" is "dog-1" moved forward by one.
    assert {(r.doc_name, r.key): r.hits for r in hits if r.hits} == {("a", 0): 1, ("a", 1): 1, (None, 0): 1}


def test_supplied_key_is_validated_and_reduced(spark):
    enc = _enciphered(spark, {"a": 3, "b": 5})
    dictionary = spark.createDataFrame([(w,) for w in DICTIONARY], "word string")
    supplied = spark.createDataFrame([("a", 29), ("b", 7)], "doc_name string, key int")
    got = {r.doc_name: r.key for r in cipher.find_keys(enc, "value", dictionary, ["doc_name"], supplied=supplied).collect()}
    assert got == {"a": 3, "b": -1}


def test_candidate_keys_are_a_permutation(spark):
    df = spark.createDataFrame([("few", 1, "AAA BB C"), ("none", 1, "123")], LINES)
    ranks = cipher.rank_letters(cipher.letter_report(df, "value", ["doc_name"]), ["doc_name"])
    align = cipher.align_by_rank(ranks, cipher.profile_table(spark), ["doc_name"])
    cands = cipher.candidate_keys(align, df.select("doc_name").distinct(), ["doc_name"])
    for doc in ("few", "none"):
        keys = [r.key for r in cands.where(F.col("doc_name") == doc).orderBy("priority").collect()]
        assert sorted(keys) == list(range(26))
    # A against E, B against T, C against A: distances 4, 18, 2 come first.
    first = [r.key for r in cands.where("doc_name = 'few'").orderBy("priority").limit(3).collect()]
    assert first == [4, 18, 2]
    none = [r.key for r in cands.where("doc_name = 'none'").orderBy("priority").collect()]
    assert none == list(range(26))


def test_tied_counts_rank_by_letter(spark):
    df = spark.createDataFrame([("t", 1, "ba ab _ _ _")], LINES)
    ranks = cipher.rank_letters(cipher.letter_report(df, "value", ["doc_name"]), ["doc_name"])
    assert [(r.letter, r.rank) for r in ranks.orderBy("rank").collect()] == [("A", 1), ("B", 2)]


CASES = [
    (cipher_jobs.cipher_letter_report, cipher_jobs.CIPHER_LETTER_REPORT_SQL),
    (cipher_jobs.cipher_letter_ranks, cipher_jobs.CIPHER_LETTER_RANKS_SQL),
    (cipher_jobs.cipher_rank_alignment, cipher_jobs.CIPHER_RANK_ALIGNMENT_SQL),
    (cipher_jobs.cipher_shift_estimate, cipher_jobs.CIPHER_SHIFT_ESTIMATE_SQL),
    (cipher_jobs.cipher_candidate_keys, cipher_jobs.CIPHER_CANDIDATE_KEYS_SQL),
    (cipher_jobs.cipher_key_hits, cipher_jobs.CIPHER_KEY_HITS_SQL),
    (cipher_jobs.crack_cipher_corpus, cipher_jobs.CRACK_CIPHER_CORPUS_SQL),
    (cipher_jobs.cipher_decode_fixed_key, cipher_jobs.CIPHER_DECODE_FIXED_KEY_SQL),
    (cipher_jobs.cipher_encode_corpus, cipher_jobs.CIPHER_ENCODE_CORPUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_crack_job_writes_reports_and_files(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/cipher_lines.parquet")
    dictionary = spark.read.parquet(f"{odd_dir}/word_list.parquet")
    keys = cipher_jobs.run_crack_job(spark, lines, dictionary, scratch)
    assert keys.count() == lines.select("doc_name").distinct().count()
    reports = spark.read.option("header", True).csv(f"{scratch}/letter_reports")
    assert set(reports.columns) >= {"letter", "percentage", "occurrences", "representations", "doc_name"}
    decoded = spark.read.text(f"{scratch}/decoded")
    solved = lines.join(keys.where("key >= 0"), "doc_name").count()
    assert decoded.count() == solved


def test_failed_files_report_best_key(spark):
    # The sf0.1 intercepts hold noise files for which no key reaches the threshold.
    data = os.path.join(data_root(), "sf0.1")
    failed = {r.doc_name: r for r in cipher_jobs.cipher_failed_files(spark, data).collect()}
    keys = {r.doc_name: r.key for r in cipher_jobs.crack_cipher_corpus(spark, data).select("doc_name", "key").distinct().collect()}
    assert failed and set(failed) == {d for d, k in keys.items() if k < 0}
    for row in failed.values():
        assert row.best_hits < 5
