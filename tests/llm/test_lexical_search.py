"""Ranked search against scores of all documents (all texts are made up for the test)."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.lexical_search import FILE_SHARDS, Shard, _places, _queries, build_index, build_shard, ranked_documents, terms

DOCS = "doc_id long, text string, score int, item_id int"


def all_scores(items, docs, k):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({x: x + 32 for x in range(65, 91)}))
    found = [(doc_id, Counter(split(text))) for doc_id, text, *_ in docs]
    sizes = [sum(x.values()) for _, x in found]
    n, total, df = sum(x > 0 for x in sizes), sum(sizes), Counter(t for _, x in found for t in x)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, uses), size in zip(found, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * uses[t] // (1000 * uses[t] + 8 * (25 + 75 * size * n // total))) for t in split(text) if t in uses)
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranks_match_scores_of_all_documents(spark):
    draw = random.Random(2)
    line = lambda n: " ".join(f"Wört{int(draw.expovariate(0.05))}" for _ in range(n))
    docs = [(k, line(draw.choice([1, 5, 40, 200])), 1, 2) for k in range(300)]
    docs += [(k + 1000, text, 1, 2) for k, text, *_ in docs[:40]] + docs[:3]  # ties and repeated rows
    docs += [(None, docs[0][1], 0, 0), (5000, None, 0, 0), (5001, "", 0, 0), (5002, "-- !", 0, 0), (5003, line(30_000), 0, 0), (5004, "a_b/C1", 0, 0)]
    items = [(k, line(15)) for k in range(20)] + [(100, "c1 c1 B"), (101, None), (102, "unseen"), (103, docs[7][1])]
    table = spark.createDataFrame(docs, DOCS).repartition(4)
    got = ranked_documents(spark.createDataFrame(items + items[:2], "item_id long, text string"), table, k=10)
    assert sorted(tuple(x) for x in got.collect()) == all_scores(items, docs, 10)


def test_an_empty_side_gives_no_rows(spark):
    full, empty = spark.createDataFrame([(1, "a", 0, 0)], DOCS), spark.createDataFrame([], DOCS)
    items = full.selectExpr("doc_id as item_id", "text")
    assert ranked_documents(items, empty).count() == 0
    assert ranked_documents(items.limit(0), full).count() == 0


def test_blocks_are_skipped():
    """Two sets of documents with few words in common: a search in one leaves most postings of the other unread."""
    draw = random.Random(4)
    docs = [[f"{side}{draw.randrange(60)}" for _ in range(30)] + ["the"] for k in range(400) for side in "ab"]
    shard = Shard(build_shard(list(range(800)), [terms(" ".join(x).encode()) for x in docs], (800, 800 * 31)))
    query = [("the", 1), *((f"a{k}", 1000) for k in range(12))]
    assert len(shard.best(query, 5)) == 5
    assert 0 < shard.read < 0.9 * sum(sum(t in x for x in docs) for t, _ in query)


def test_a_shard_opened_for_some_terms_finds_the_same():
    """Ids are repeated or missing, and one wanted term is in no document."""
    draw = random.Random(8)
    found = [[f"é{draw.randrange(40)}".encode() for _ in range(draw.choice([1, 20]))] for _ in range(60)]
    row = build_shard([None, 7, 7, *range(57)], found, (60, sum(map(len, found))))
    assert row["terms"] == [x.decode() for x in dict.fromkeys(t for words in found for t in words)]
    query = [("é1", 3), ("é2", 5), ("é3", 1), ("unseen", 9)]
    places = _places(pa.array(row["terms"]), {x for x, _ in query})
    assert places.keys() == {"é1", "é2", "é3"}
    assert Shard(row, places).best(query, 10) == Shard(row).best(query, 10) != []
    assert _places(pa.array(row["terms"]), set()) == {}


def test_few_shards_share_a_file(spark):
    docs = spark.createDataFrame([(k, f"a b{k}", 0, 0) for k in range(60)], DOCS).coalesce(1)
    index = build_index(docs, (60, 120), shard_terms=10)
    sizes = [x["count"] for x in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 12
    assert max(sizes) <= FILE_SHARDS


def test_shards_meet_only_blocks_of_items(spark):
    """Empty shuffle partitions would each meet every part of the index in a task of its own."""
    docs = spark.createDataFrame([(k, f"a b{k}", 0, 0) for k in range(60)], DOCS)
    index = build_index(docs, (60, 120))
    own = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {x: spark.conf.get(x) for x in own}
    try:
        for x, value in own.items():
            spark.conf.set(x, value)
        queries = _queries(docs.selectExpr("doc_id as item_id", "text"), index, 60)
        assert sum(len(x["items"]) for x in queries.collect()) == 60
        assert queries.rdd.getNumPartitions() <= 2
    finally:
        for x, value in before.items():
            spark.conf.set(x, value)
