import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from quarry.plans import ml_jobs, stream_jobs
from tests.conftest import data_root
from tests.helpers import assert_same_as_sql, normalized


def split_table(src_dir: str, name: str, dst_dir: str, parts: int, only: range | None = None) -> None:
    """Copy one table into ``dst_dir/<name>.parquet/`` as ``parts`` files in row (arrival) order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts) if only is None else only:
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


@pytest.fixture(scope="module")
def arrival_dir():
    """The feeds in arrival order (a few rows up to 15 minutes late), as multi-batch sources need."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def feed_dir(arrival_dir, scratch):
    d = os.path.join(scratch, "feed")
    split_table(arrival_dir, "tweet_feed", d, 4)
    shutil.copy(os.path.join(arrival_dir, "spend_history.parquet"), d)
    split_table(arrival_dir, "spend_feed", d, 3)
    return d


def test_sliding_counts_over_several_batches(spark, arrival_dir, feed_dir, scratch):
    got = stream_jobs.sliding_hashtag_counts(spark, feed_dir, f"{scratch}/state", max_files_per_trigger=1)
    assert_same_as_sql(got, stream_jobs.SLIDING_HASHTAG_COUNTS_SQL, arrival_dir)


def test_restart_neither_loses_nor_repeats(spark, arrival_dir, scratch):
    d = os.path.join(scratch, "growing")
    split_table(arrival_dir, "tweet_feed", d, 4, only=range(0, 2))
    state = f"{scratch}/state"
    stream_jobs.stream_word_count(spark, d, state, max_files_per_trigger=1)
    split_table(arrival_dir, "tweet_feed", d, 4, only=range(2, 4))
    got = stream_jobs.stream_word_count(spark, d, state, max_files_per_trigger=1)
    assert_same_as_sql(got, stream_jobs.STREAM_WORD_COUNT_SQL, arrival_dir)


def test_trending_top_ten_and_published_view(spark, arrival_dir, feed_dir, scratch):
    got = stream_jobs.trending_hashtags(spark, feed_dir, f"{scratch}/state", max_files_per_trigger=1, table="trending_test")
    assert_same_as_sql(got, stream_jobs.TRENDING_HASHTAGS_SQL, arrival_dir)
    published = spark.sql("SELECT * FROM global_temp.trending_test").collect()
    assert 0 < len(published) <= 10
    assert len({r.window_start for r in published}) == 1


def test_stream_scoring_equals_batch_scoring(spark, feed_dir, scratch):
    streamed = stream_jobs.spend_feed_scoring(spark, feed_dir, f"{scratch}/state", max_files_per_trigger=1)
    batch = ml_jobs.spend_batch_predict(spark, feed_dir, f"{scratch}/model")
    assert normalized([tuple(r) for r in streamed.collect()]) == normalized([tuple(r) for r in batch.collect()])
    folders = sorted(os.listdir(f"{scratch}/state/batches"))
    assert len([f for f in folders if f.startswith("batch_id=")]) == 3


def test_strict_scoring_fails_on_bad_lines(spark, feed_dir, scratch):
    with pytest.raises(Exception):
        stream_jobs.spend_feed_scoring(spark, feed_dir, f"{scratch}/strict", strict=True)


STREAM_CASES = [
    (stream_jobs.sliding_hashtag_counts, stream_jobs.SLIDING_HASHTAG_COUNTS_SQL),
    (stream_jobs.stream_word_count, stream_jobs.STREAM_WORD_COUNT_SQL),
    (stream_jobs.trending_hashtags, stream_jobs.TRENDING_HASHTAGS_SQL),
    (stream_jobs.published_hashtag_ranking, stream_jobs.PUBLISHED_HASHTAG_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_single_batch_streams_match_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


CASES = [
    (stream_jobs.message_text_extract, stream_jobs.MESSAGE_TEXT_EXTRACT_SQL),
    (stream_jobs.hashtag_counts, stream_jobs.HASHTAG_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_arrival_stamp_on_text_stream(spark, scratch):
    from quarry.streaming import jobs

    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("a b a\nb\n")
    stream = jobs.stamp_arrival(jobs.read_line_stream(spark, "text", path=src))
    words = stream.select("received_at", F.explode(F.split("value", " ")).alias("word"))
    counts = jobs.windowed_counts(words, "received_at", "word", "10 seconds")
    q = jobs.start_change_log(counts, f"{scratch}/log", f"{scratch}/ck")
    jobs.run_stream(q, 120)
    got = jobs.current_counts(spark, f"{scratch}/log", ["window_start", "word"], "window_start timestamp, window_end timestamp, word string, count bigint")
    assert sorted((r.word, r["count"]) for r in got.collect()) == [("a", 2), ("b", 2)]


def test_a_time_limit_never_gives_a_partial_result(spark, feed_dir, scratch):
    with pytest.raises(TimeoutError):
        stream_jobs.sliding_hashtag_counts(spark, feed_dir, f"{scratch}/short", max_files_per_trigger=1, timeout=0.01)


def test_published_ranking_is_there_after_a_restart(spark, feed_dir, scratch):
    run = lambda: stream_jobs.trending_hashtags(spark, feed_dir, f"{scratch}/state", max_files_per_trigger=1, table="restarted")
    run()
    before = spark.table("global_temp.restarted").collect()
    spark.catalog.dropGlobalTempView("restarted")
    run()
    assert sorted(spark.table("global_temp.restarted").collect()) == sorted(before)


def test_malformed_input_is_rejected(spark):
    from quarry.functions.parse import csv_fields, json_text_field

    bad = ['{"text":"a"}]', '{"text":"a"}}', '{"text":"a"}],"x":[1', '{"text":"a"},null', '{"text":"a"}xyz', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}', '{"text":"a","text":"b"}']  # corrupted on purpose
    df = spark.createDataFrame([(x,) for x in [*bad, ' {"text":"a"} ']], "v string")
    assert [r[0] for r in df.select(json_text_field(F.col("v"))).collect()] == [None] * len(bad) + ["a"]
    lines = spark.createDataFrame([("1,2\r",), ("1,2\n",), ("1, 2",)], "v string")
    assert [r.bad for r in lines.select(csv_fields(F.col("v"), ["a", "b"])[1]).collect()] == [True, True, False]


def test_published_ranking_survives_stops(spark, arrival_dir, scratch):
    """The feed arrives in two parts, with a stop between them; the log is merged often."""
    d, state = os.path.join(scratch, "growing"), f"{scratch}/state"
    split_table(arrival_dir, "tweet_feed", d, 12, only=range(0, 6))
    stream_jobs.trending_hashtags(spark, d, state, max_files_per_trigger=1, table="stopped", merge_every=2)
    split_table(arrival_dir, "tweet_feed", d, 12, only=range(6, 12))
    got = stream_jobs.trending_hashtags(spark, d, state, max_files_per_trigger=1, table="stopped", merge_every=2)
    assert_same_as_sql(got, stream_jobs.TRENDING_HASHTAGS_SQL, arrival_dir)
    ranking = spark.table("global_temp.stopped").select("rank", "window_start", "window_end", "tag", "count")
    assert_same_as_sql(ranking, stream_jobs.PUBLISHED_HASHTAG_RANKING_SQL, arrival_dir)
    assert len([x for x in os.listdir(f"{state}/counts") if x.startswith("batch_id=")]) < 9


def test_following_a_feed_stops_in_time_and_goes_on(spark, feed_dir, scratch):
    assert not stream_jobs.follow_spend_feed(spark, feed_dir, f"{scratch}/state", timeout=15, interval="1 second")
    streamed = stream_jobs.spend_feed_scoring(spark, feed_dir, f"{scratch}/state")
    assert streamed.count() == spark.read.parquet(f"{feed_dir}/spend_feed.parquet").count()
