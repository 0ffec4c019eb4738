import pytest
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.plans import text_jobs
from tests.helpers import assert_same_as_sql

LINES = "doc_name string, line_no bigint, value string"


def lines(spark, values, doc="d"):
    return spark.createDataFrame([(doc, i + 1, v) for i, v in enumerate(values)], LINES)


def test_five_word_example(spark):
    df = lines(spark, ["word Word word WoRd apple"])
    got = {r.word: r for r in text.word_stats(df, "value").collect()}
    assert got["word"].occurrences == 4
    assert got["word"].percentage == pytest.approx(0.8)
    assert got["word"].representations == "WoRd,Word,word"
    assert got["apple"].occurrences == 1 and got["apple"].percentage == pytest.approx(0.2)
    totals = text.corpus_totals(df, "value").first()
    assert (totals.total_tokens, totals.total_chars) == (5, 21)


def test_one_line_with_repeats(spark):
    df = lines(spark, ["word Word word WoRd apple word word word"])
    got = {r.word: (r.occurrences, r.percentage) for r in text.word_stats(df, "value").collect()}
    assert got["word"] == (7, pytest.approx(0.875))
    assert got["apple"] == (1, pytest.approx(0.125))


def test_token_class_and_odd_rows(spark):
    # ASCII 65-122 includes [ \ ] ^ _ `; accented letters, ß and tabs separate tokens.
    df = lines(spark, [None, "", "   ", "a_b [x] c\\d ^e `f", "café ßig\tTab", "'quoted' well-known 2020"])
    toks = [r.token for r in text.tokenize(df, "value").orderBy("line_no", "pos").collect()]
    assert toks == ["a_b", "[x]", "c\\d", "^e", "`f", "caf", "ig", "Tab", "'quoted'", "well-known", "2020"]
    chars = {r.letter for r in text.char_stats(df, "value").collect()}
    assert {"_", "[", "]", "\\", "^", "`", "'", "-", "2"} <= chars
    assert "é" not in chars and " " not in chars


def test_empty_input_totals(spark):
    df = lines(spark, [None])
    row = text.corpus_totals(df, "value").first()
    assert (row.total_tokens, row.total_chars) == (0, 0)
    assert text.distinct_words(df, "value").first().distinct_words == 0


def test_raw_word_count_keeps_empty_pieces(spark):
    df = lines(spark, ["a  b ", "", None, "A\tb"])
    got = {r.word: r["count"] for r in text.word_count(df, "value").collect()}
    assert got == {"a": 1, "": 3, "b": 1, "A\tb": 1}
    assert sum(got.values()) == 3 + 3


def test_shares_sum_to_one_per_group(spark):
    df = spark.createDataFrame(
        [("x", 1, "one two two"), ("y", 1, "three"), ("y", 2, "Three four")], LINES
    )
    rows = text.word_stats(df, "value", by=["doc_name"]).collect()
    for doc in ("x", "y"):
        assert sum(r.percentage for r in rows if r.doc_name == doc) == pytest.approx(1.0)


def test_repartitioning_changes_nothing(spark, small_dir):
    base = text_jobs.word_stats_report(spark, small_dir)
    shuffled = text.word_stats(
        spark.read.parquet(f"{small_dir}/corpus_lines.parquet").repartition(13), "value"
    )
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_hashtags(spark):
    df = spark.createDataFrame([("#Deal! #deal # x#y #DEAL",), (None,)], "text string")
    got = {r.tag: r["count"] for r in text.hashtag_counts(df, "text").collect()}
    assert got == {"#deal!": 1, "#deal": 2, "#": 1}


def test_approx_distinct_within_ten_percent(spark, small_dir):
    approx = {r.doc_name: r.distinct_words for r in text_jobs.approx_distinct_words_per_doc(spark, small_dir).collect()}
    lines_df = spark.read.parquet(f"{small_dir}/corpus_lines.parquet")
    exact = {
        r.doc_name: r.n
        for r in text.word_stats(lines_df, "value", by=["doc_name"]).groupBy("doc_name").agg(F.count("*").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for doc, n in exact.items():
        assert abs(approx[doc] - n) <= 0.1 * n


CASES = [
    (text_jobs.word_stats_report, text_jobs.WORD_STATS_SQL),
    (text_jobs.char_stats_report, text_jobs.CHAR_STATS_SQL),
    (text_jobs.corpus_totals, text_jobs.CORPUS_TOTALS_SQL),
    (text_jobs.raw_word_count, text_jobs.RAW_WORD_COUNT_SQL),
    (text_jobs.doc_word_stats, text_jobs.DOC_WORD_STATS_SQL),
    (text_jobs.top_words, text_jobs.TOP_WORDS_SQL),
    (text_jobs.distinct_word_count, text_jobs.DISTINCT_WORD_COUNT_SQL),
    (text_jobs.dictionary_word_hits, text_jobs.DICTIONARY_WORD_HITS_SQL),
    (text_jobs.line_contains, text_jobs.LINE_CONTAINS_SQL),
    (text_jobs.line_regex_match, text_jobs.LINE_REGEX_MATCH_SQL),
    (text_jobs.tokenize_lines, text_jobs.TOKENIZE_LINES_SQL),
    (text_jobs.normalize_lines, text_jobs.NORMALIZE_LINES_SQL),
    (text_jobs.line_count_per_doc, text_jobs.LINE_COUNT_PER_DOC_SQL),
    (text_jobs.keyed_line_sample, text_jobs.KEYED_LINE_SAMPLE_SQL),
    (text_jobs.even_line_numbers, text_jobs.EVEN_LINE_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_word_report_from_text_files(spark, scratch):
    for name, content in (("a.txt", "One two,\nONE\n\n"), ("b.txt", "two's one-two\r\nzwölf one")):
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(content)
    got = {r.word: (r.occurrences, r.representations) for r in text_jobs.word_stats_from_text(spark, scratch).collect()}
    assert got == {"one": (3, "ONE,One,one"), "two": (1, "two"), "two's": (1, "two's"), "one-two": (1, "one-two"), "zw": (1, "zw"), "lf": (1, "lf")}


def test_shares_of_a_group_do_not_fold_its_words_twice(spark, capsys):
    lines = spark.createDataFrame([("a", "One one two"), ("a", None), (None, "two Two TWO one")], "doc_name string, value string")
    report = text.word_stats(lines, "value", by=["doc_name"])
    report.explain()
    shuffles = [x for x in capsys.readouterr().out.splitlines() if "Exchange" in x]
    assert sum("_groupingexpression" in x for x in shuffles) == 1
    found = sorted((str(x.doc_name), x.word, x.occurrences, round(x.percentage, 6), x.representations) for x in report.collect())
    assert found == [("None", "one", 1, 0.25, "one"), ("None", "two", 3, 0.75, "TWO,Two,two"), ("a", "one", 2, 0.666667, "One,one"), ("a", "two", 1, 0.333333, "two")]
