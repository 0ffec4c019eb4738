"""Message and record streams: ``tweet_feed`` (received_at, payload JSON) and ``spend_feed`` (arrived_at, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.parse import json_text_field
from quarry.functions.text import space_pieces
from quarry.operators import ml, text
from quarry.plans.ml_jobs import parse_spend_lines, score_spend_records, train_spend_model
from quarry.session import scratch_path
from quarry.sources.tables import read_table, table_path
from quarry.streaming import jobs

TWEET_SCHEMA = "received_at timestamp, payload string"
SPEND_FEED_SCHEMA = "arrived_at timestamp, value string"
SCORED_SCHEMA = (
    "arrived_at timestamp, value string, avg_session_length double, time_on_app double, "
    "time_on_website double, length_of_membership double, predictions double, bad boolean"
)
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, tag string, count bigint"
LATE_DELAY = "16 minutes"


def messages(feed: DataFrame) -> DataFrame:
    """``(received_at, text)`` for every message whose payload is a JSON object with a string ``text``."""
    return feed.select("received_at", json_text_field(F.col("payload")).alias("text")).where(F.col("text").isNotNull())


def message_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of each well-formed message, broken and text-less ones skipped."""
    return messages(read_table(spark, data_dir, "tweet_feed"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each lower-cased hashtag occurs across all messages."""
    return text.hashtag_counts(messages(read_table(spark, data_dir, "tweet_feed")), "text")


def _tweet_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.read_parquet_stream(spark, table_path(data_dir, "tweet_feed"), TWEET_SCHEMA, max_files_per_trigger)


def _tag_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    msgs = messages(_tweet_stream(spark, data_dir, max_files_per_trigger))
    return msgs.select("received_at", F.explode(text.hashtags(F.col("text"))).alias("tag"))


def sliding_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hashtag counts in 20-second windows sliding by 10 seconds, computed as a stream."""
    state = state_dir or scratch_path(spark, "sliding-hashtags")
    counts = jobs.windowed_counts(_tag_stream(spark, data_dir, max_files_per_trigger), "received_at", "tag", "20 seconds", "10 seconds", LATE_DELAY)
    q = jobs.start_change_log(counts, f"{state}/counts", f"{state}/checkpoints/counts", trigger, keys=["window_start", "tag"])
    jobs.drain(q, timeout)
    return jobs.current_counts(
        spark, f"{state}/counts", ["window_start", "tag"], COUNTS_SCHEMA
    ).select("window_start", "window_end", "tag", "count")


def _rank_hashtags(
    spark: SparkSession, data_dir: str, state: str, trigger: dict | None, table: str, max_files_per_trigger: int | None, merge_every: int = 50
) -> tuple[StreamingQuery, jobs.PublishedRanking]:
    """Start the one stream that feeds both the counts of all windows and the published ranking."""
    counts = jobs.windowed_counts(_tag_stream(spark, data_dir, max_files_per_trigger), "received_at", "tag", "20 seconds", "10 seconds", LATE_DELAY)
    ranking = jobs.PublishedRanking(spark, f"{state}/counts", "tag", table, f"{state}/published", 10, LATE_DELAY)
    keys = ["window_start", "tag"]
    query = jobs.start_change_log(counts, f"{state}/counts", f"{state}/checkpoints/counts", trigger, keys=keys, merge_every=merge_every, after_batch=ranking.after_batch)
    return query, ranking


def trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
    table: str = "trending_hashtags",
    max_files_per_trigger: int | None = None,
    merge_every: int = 50,
) -> DataFrame:
    """Top ten hashtags of every sliding window; the newest finished window is also published as a view."""
    state = state_dir or scratch_path(spark, "trending-hashtags")
    query, ranking = _rank_hashtags(spark, data_dir, state, trigger, table, max_files_per_trigger, merge_every)
    jobs.drain(query, timeout)
    ranking.close()
    return jobs.top_per_window(jobs.current_counts(spark, f"{state}/counts", ["window_start", "tag"], COUNTS_SCHEMA), "tag", 10)


def published_hashtag_ranking(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    timeout: float | None = None,
    table: str = "published_hashtag_ranking",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """What readers of the published view see once the whole feed is read: the ten most frequent hashtags of its newest window."""
    state = state_dir or scratch_path(spark, "published-hashtags")
    query, ranking = _rank_hashtags(spark, data_dir, state, None, table, max_files_per_trigger)
    jobs.drain(query, timeout)
    return ranking.close().select("rank", "window_start", "window_end", "tag", "count")


def follow_hashtags(spark: SparkSession, data_dir: str, state_dir: str, timeout: float = 900.0, table: str = "trending_hashtags", interval: str = "10 seconds") -> bool:
    """Keep the published ranking up to date while messages arrive, for ``timeout`` seconds.

    Returns whether the stream ended by itself; False means that it was stopped and input may be left.  Another call with the same
    ``state_dir`` goes on where this one stopped.
    """
    query, _ = _rank_hashtags(spark, data_dir, state_dir, {"processingTime": interval}, table, None)
    return jobs.run_stream(query, timeout)


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Word counts (single-space pieces, case kept) per 10-second window of arrival time."""
    state = state_dir or scratch_path(spark, "stream-word-count")
    msgs = messages(_tweet_stream(spark, data_dir, max_files_per_trigger))
    words = msgs.select("received_at", F.explode(space_pieces("text")).alias("word"))
    counts = jobs.windowed_counts(words, "received_at", "word", "10 seconds", None, LATE_DELAY)
    q = jobs.start_change_log(counts, f"{state}/counts", f"{state}/checkpoints/counts", trigger, keys=["window_start", "word"])
    jobs.drain(q, timeout)
    return jobs.current_counts(
        spark, f"{state}/counts", ["window_start", "word"], "window_start timestamp, window_end timestamp, word string, count bigint"
    ).select("window_start", "window_end", "word", "count")


def read_scored_batches(spark: SparkSession, out_path: str) -> DataFrame:
    """All scored batch folders written by the scoring stream, as one typed table."""
    if not jobs._is_dir(spark, out_path):
        return spark.createDataFrame([], SCORED_SCHEMA)
    df = spark.read.schema(SCORED_SCHEMA + ", batch_id int").options(**jobs.CSV_BATCH_OPTIONS).csv(out_path)
    return df.drop("batch_id")


def _score_feed(spark: SparkSession, data_dir: str, state: str, trigger: dict | None, strict: bool, max_files_per_trigger: int | None) -> StreamingQuery:
    """Start the scoring stream with the model stored in ``state``, which is fitted first where it is missing."""
    model_dir = f"{state}/model"
    if not jobs._is_dir(spark, model_dir):
        train_spend_model(spark, data_dir, model_dir)
    feed = jobs.read_parquet_stream(spark, table_path(data_dir, "spend_feed"), SPEND_FEED_SCHEMA, max_files_per_trigger)
    scored = score_spend_records(parse_spend_lines(feed), ml.load_model(model_dir))
    return jobs.start_batch_files(scored, f"{state}/batches", f"{state}/checkpoints/batches", trigger, strict=strict)


def spend_feed_scoring(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
    strict: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse and score arriving spend records with the saved spend model, one CSV folder per batch."""
    state = state_dir or scratch_path(spark, "spend-scoring")
    jobs.drain(_score_feed(spark, data_dir, state, trigger, strict, max_files_per_trigger), timeout)
    return read_scored_batches(spark, f"{state}/batches")


def follow_spend_feed(spark: SparkSession, data_dir: str, state_dir: str, timeout: float = 900.0, strict: bool = False, interval: str = "10 seconds") -> bool:
    """Score spend records as they arrive, for ``timeout`` seconds; the results lie in ``state_dir/batches``.

    Returns whether the stream ended by itself; False means that it was stopped and input may be left.  Another call with the same
    ``state_dir`` goes on where this one stopped.
    """
    return jobs.run_stream(_score_feed(spark, data_dir, state_dir, {"processingTime": interval}, strict, None), timeout)


MESSAGE_TEXT_EXTRACT_SQL = """
SELECT received_at, payload->>'$.text' AS text FROM tweet_feed
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.text') = 'VARCHAR'
"""

HASHTAG_COUNTS_SQL = f"""
WITH m AS ({MESSAGE_TEXT_EXTRACT_SQL}),
p AS (SELECT unnest(string_split(text, ' ')) AS piece FROM m)
SELECT lower(piece) AS tag, count(*)::BIGINT AS count FROM p WHERE starts_with(piece, '#') GROUP BY 1
"""

_TAGS_SQL = f"""
WITH m AS ({MESSAGE_TEXT_EXTRACT_SQL}),
p AS (SELECT received_at, unnest(string_split(text, ' ')) AS piece FROM m),
t AS (SELECT received_at, lower(piece) AS tag FROM p WHERE starts_with(piece, '#')),
w AS (SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS b, tag FROM t),
c AS (SELECT b + INTERVAL 0 SECOND AS window_start, tag FROM w UNION ALL
      SELECT b - INTERVAL 10 SECOND, tag FROM w),
sc AS (SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, tag, count(*)::BIGINT AS count FROM c GROUP BY ALL)
"""

SLIDING_HASHTAG_COUNTS_SQL = _TAGS_SQL + "SELECT window_start, window_end, tag, count FROM sc"

TRENDING_HASHTAGS_SQL = _TAGS_SQL + """
SELECT window_start, window_end, rank, tag, count FROM (
  SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, tag))::INTEGER AS rank FROM sc)
WHERE rank <= 10
"""

PUBLISHED_HASHTAG_RANKING_SQL = _TAGS_SQL + """
SELECT (row_number() OVER (ORDER BY count DESC, tag))::INTEGER AS rank, window_start, window_end, tag, count
FROM sc WHERE window_start = (SELECT max(window_start) FROM sc) ORDER BY count DESC, tag LIMIT 10
"""

STREAM_WORD_COUNT_SQL = f"""
WITH m AS ({MESSAGE_TEXT_EXTRACT_SQL}),
p AS (SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, unnest(string_split(text, ' ')) AS word FROM m)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word, count(*)::BIGINT AS count FROM p GROUP BY ALL
"""
