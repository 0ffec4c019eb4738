import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.plans import graph_jobs
from tests.helpers import assert_same_as_sql

GOLDEN = ["1 2", "2 3 4", "3 4", "4 1 5", "5 3"]


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_golden_history(spark, scratch):
    df = lines(spark, GOLDEN)
    hist = graph.pagerank_history(graph.adjacency_vertices(df), graph.adjacency_edges(df), scratch)
    got = {(r.page, r.iteration): (r.pagerank, r.perc_rank) for r in hist.collect()}
    assert len(got) == 30 * 5
    assert got[("1", 0)][0] == pytest.approx(0.2)
    assert got[("1", 1)][0] == pytest.approx(0.235)
    assert got[("4", 1)][0] == pytest.approx(0.405)
    expected = {"1": 0.7723196821, "2": 0.8056407708, "3": 1.1476149731, "4": 1.4661954350, "5": 0.7723196821}
    for page, value in expected.items():
        assert got[(page, 29)][0] == pytest.approx(value, abs=1e-9)
    assert got[("4", 29)][1] == pytest.approx(0.2953603328, abs=1e-9)


def test_golden_library_ranks(spark, scratch):
    df = lines(spark, GOLDEN)
    ranks = {r.id: r.pagerank for r in graph.pagerank(graph.adjacency_vertices(df), graph.adjacency_edges(df), scratch).collect()}
    expected = {"1": 0.7777746182, "2": 0.8111910908, "3": 1.1559608107, "4": 1.4772988621, "5": 0.7777746182}
    for page, value in expected.items():
        assert ranks[page] == pytest.approx(value, abs=1e-9)
    assert sum(ranks.values()) == pytest.approx(5.0)


def test_resume_after_stop_gives_same_result(spark, scratch):
    df = lines(spark, GOLDEN)
    v, e = graph.adjacency_vertices(df), graph.adjacency_edges(df)
    full = sorted(graph.pagerank_history(v, e, f"{scratch}/a").collect())
    w = graph.out_weighted_edges(e)
    graph.damped_rank_rounds(v, w, f"{scratch}/b", rounds=7).count()
    # An unfinished attempt at round 8, as a crash mid-write leaves it, is skipped and kept.
    stale = os.path.join(scratch, "b", "rounds", "round=000008", "attempt-crashed")
    os.makedirs(stale)
    resumed = sorted(graph.pagerank_history(v, e, f"{scratch}/b").collect())
    assert [(r.page, r.iteration) for r in resumed] == [(r.page, r.iteration) for r in full]
    for a, b in zip(resumed, full):
        assert a.pagerank == pytest.approx(b.pagerank, rel=1e-12)
        assert a.perc_rank == pytest.approx(b.perc_rank, rel=1e-12)
    assert os.path.isdir(stale)


def test_state_of_other_links_is_refused(spark, scratch):
    df, other = lines(spark, GOLDEN), lines(spark, ["1 2", "2 1"])
    graph.pagerank_history(graph.adjacency_vertices(df), graph.adjacency_edges(df), scratch, iterations=1).count()
    with pytest.raises(ValueError, match="other links"):
        graph.pagerank_history(graph.adjacency_vertices(other), graph.adjacency_edges(other), scratch, iterations=1)
    with pytest.raises(ValueError, match="other links"):
        graph.pagerank_history(graph.adjacency_vertices(df), graph.adjacency_edges(df), scratch, damping=0.5, iterations=1)


def test_rank_job_finishes_after_a_stop_while_files_are_written(spark, scratch, monkeypatch):
    df = lines(spark, GOLDEN)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(graph_jobs, "move_folder", stop)
        graph_jobs.run_pagerank_job(spark, df, scratch)
    assert not os.path.exists(f"{scratch}/history_csv")
    for _ in range(2):
        graph_jobs.run_pagerank_job(spark, df, scratch)
        assert spark.read.option("header", True).csv(f"{scratch}/history_csv").count() == 30 * 5


def test_odd_graph_shapes(spark, scratch):
    # Blank lines, double spaces, a self-link, a repeated target, a target-only id and a page without in-links.
    df = lines(spark, ["", "a  b b", "b a ", "c c x", "d a", "   ", "a b b"])
    verts = sorted(r.id for r in graph.adjacency_vertices(df).collect())
    assert verts == ["a", "b", "c", "d"]
    assert sorted(r.id for r in graph.adjacency_vertices(df, include_targets=True).collect()) == ["a", "b", "c", "d", "x"]
    edges = graph.adjacency_edges(df).collect()
    assert len(edges) == 2 + 1 + 2 + 1 + 2
    deg = {r.id: r.degree for r in graph.degrees(graph.adjacency_edges(df)).collect()}
    assert deg["c"] == 3 and deg["x"] == 1 and sum(deg.values()) == 2 * len(edges)
    hist = graph.pagerank_history(graph.adjacency_vertices(df), graph.adjacency_edges(df), scratch)
    d1 = hist.where("page = 'd' AND iteration = 1").first()
    assert d1.pagerank == pytest.approx(0.15)
    totals = hist.groupBy("iteration").agg(F.sum("perc_rank").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in totals)


CASES = [
    (graph_jobs.link_vertices, graph_jobs.LINK_VERTICES_SQL),
    (graph_jobs.link_edges, graph_jobs.LINK_EDGES_SQL),
    (graph_jobs.link_degrees, graph_jobs.LINK_DEGREES_SQL),
    (graph_jobs.pages_both_sides, graph_jobs.PAGES_BOTH_SIDES_SQL),
    (graph_jobs.pagerank_history, graph_jobs.PAGERANK_HISTORY_SQL),
    (graph_jobs.pagerank_final, graph_jobs.PAGERANK_FINAL_SQL),
    (graph_jobs.rank_report, graph_jobs.RANK_REPORT_SQL),
    (graph_jobs.latest_rank_per_vertex, graph_jobs.LATEST_RANK_PER_VERTEX_SQL),
    (graph_jobs.edge_contributions, graph_jobs.EDGE_CONTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_link_components_on_a_small_graph(spark, scratch):
    lines = ["10 9", "9 10 10", "7 7", "", "3 4", "5 4", "8"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.parquet(f"{scratch}/link_lines.parquet")
    found = {tuple(r) for r in graph_jobs.link_components(spark, scratch).collect()}
    assert found == {("10", "10", 2), ("9", "10", 2), ("7", "7", 1), ("8", "8", 1), *((x, "3", 3) for x in "345")}


def test_ranks_of_an_empty_graph(spark, scratch):
    os.makedirs(f"{scratch}/data")
    spark.createDataFrame([("",), ("  ",)], "value string").write.parquet(f"{scratch}/data/link_lines.parquet")
    for job in (graph_jobs.pagerank_history, graph_jobs.latest_rank_per_vertex, graph_jobs.edge_contributions, graph_jobs.pagerank_final):
        assert job(spark, f"{scratch}/data").count() == 0


def test_influence_on_a_small_graph(spark, scratch):
    """Messages made up for the test: a mentions b twice and itself, B mentions c."""
    payloads = [json.dumps({"text": t, "user": {"screen_name": u}}) for u, t in [("a", "@b, hi @B! x@c @"), ("A", "@a"), ("B", "see @c_1 now"), ("d", "no one")]]
    payloads += ["not json", json.dumps({"text": "@z"}), json.dumps({"text": None, "user": {"screen_name": "z"}})]
    spark.createDataFrame([(x,) for x in payloads], "payload string").write.parquet(f"{scratch}/tweet_feed.parquet")
    links, names = [("a", "b"), ("a", "b"), ("a", "a"), ("b", "c_1")], ["a", "b", "c_1", "d"]
    rank = dict.fromkeys(names, 1.0)
    for _ in range(30):
        rank = {v: 0.15 + 0.85 * sum(rank[a] / sum(x == a for x, _ in links) for a, b in links if b == v) for v in names}
    total = sum(rank.values())
    got = {r.user_name: (r.mentions, r.influence) for r in graph_jobs.user_influence_rank(spark, scratch).collect()}
    assert got == {v: (sum(b == v for _, b in links), pytest.approx(4 * rank[v] / total)) for v in names}
