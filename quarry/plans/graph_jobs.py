"""Link-graph jobs over ``link_lines`` (one adjacency line per row: a page id, then the ids it links to)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import json_text_field
from quarry.functions.text import space_pieces
from quarry.operators import graph
from quarry.operators.components import connected_components
from quarry.operators.relational import intersect_distinct, latest_per_key, latest_snapshot, union_all
from quarry.session import scratch_path
from quarry.sources.files import move_folder, path_exists
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines")


def link_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages: the first id of every non-blank line, once each."""
    return graph.adjacency_vertices(_lines(spark, data_dir))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links: one row per listed target."""
    return graph.adjacency_edges(_lines(spark, data_dir))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-links plus out-links of every id that appears in a link."""
    return graph.degrees(graph.adjacency_edges(_lines(spark, data_dir)))


def pages_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that have their own line and are also linked to."""
    lines = _lines(spark, data_dir)
    ids = graph.adjacency_vertices(lines).select("id")
    targets = graph.adjacency_edges(lines).select(F.col("dst").alias("id"))
    return intersect_distinct(ids, targets)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the smallest id of its island, a group that no link leaves or enters, and the island's number of pages."""
    lines = _lines(spark, data_dir)
    found = connected_components(graph.adjacency_edges(lines).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    pages = graph.adjacency_vertices(lines, include_targets=True).select("id")
    named = pages.join(found.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    return named.join(named.groupBy("component").agg(F.count("*").alias("pages")), "component").select("id", "component", "pages")


def pagerank_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """29 synchronous damped rounds from 1/N, every round kept with each page's share."""
    lines = _lines(spark, data_dir)
    state = state_dir or scratch_path(spark, "pagerank-history")
    return graph.pagerank_history(graph.adjacency_vertices(lines), graph.adjacency_edges(lines), state)


def pagerank_final(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """30 rounds from 1.0 over links between pages, rescaled to sum to the page count."""
    lines = _lines(spark, data_dir)
    state = state_dir or scratch_path(spark, "pagerank-final")
    return graph.pagerank(graph.adjacency_vertices(lines), graph.adjacency_edges(lines), state)


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by falling final rank (ties by id) with their share of the total."""
    return graph.rank_report(pagerank_final(spark, data_dir))


def latest_rank_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's row with the highest iteration in the stored rank history."""
    history = pagerank_history(spark, data_dir)
    return latest_per_key(history, ["page"], "iteration").select("page", "iteration", "pagerank", "perc_rank")


def edge_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each link passes on in the final round: source rank at round 29 over its out-degree."""
    lines = _lines(spark, data_dir)
    return graph.edge_contributions(graph.adjacency_edges(lines), latest_snapshot(pagerank_history(spark, data_dir), "iteration"))


def user_influence_rank(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every user who writes or is mentioned, ranked by who mentions them; ``influence`` adds up to the number of users.

    A mention is a piece between single spaces that starts with ``@`` and a letter, digit or underscore.  Names are lower-cased.
    """
    fields = [json_text_field(F.col("payload"), x).alias(name) for x, name in (("text", "text"), ("user.screen_name", "sender"))]
    messages = read_table(spark, data_dir, "tweet_feed").select(*fields).where("text is not null and sender is not null")
    found = F.filter(F.transform(space_pieces("text"), lambda x: F.lower(F.regexp_extract(x, "^@([A-Za-z0-9_]+)", 1))), lambda x: x != "")
    users = messages.select(F.lower("sender").alias("src"), found.alias("mentioned"))
    links = users.select("src", F.explode("mentioned").alias("dst"))
    names = union_all(users.select(F.col("src").alias("id")), links.select("dst")).distinct()
    ranks = graph.pagerank(names, links, state_dir or scratch_path(spark, "user-influence"))
    mentions = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("mentions"))
    return ranks.join(mentions, "id", "left").select(F.col("id").alias("user_name"), F.coalesce("mentions", F.lit(0)).alias("mentions"), F.col("pagerank").alias("influence"))


def run_pagerank_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole ranking job: resumable rounds kept under ``out_dir/state``, history as CSV per round in ``out_dir/history_csv``.

    Running it again with the same ``out_dir`` after a stop resumes from the
    last completed round and gives the same result; after a finished run it
    changes nothing.  Other links in the same ``out_dir`` are refused.  The CSV
    files get their final name only when all are written.
    """
    history = graph.pagerank_history(graph.adjacency_vertices(lines), graph.adjacency_edges(lines), f"{out_dir}/state")
    if not path_exists(spark, f"{out_dir}/history_csv"):
        attempt = f"{out_dir}/unfinished/history-{uuid.uuid4().hex}"
        history.write.partitionBy("iteration").option("header", True).csv(attempt)
        move_folder(spark, attempt, f"{out_dir}/history_csv")
    return history


# The same results in SQL, as an independent check.
_FIELDS = "list_filter(string_split(value, ' '), lambda x: x <> '')"

LINK_VERTICES_SQL = f"""
SELECT DISTINCT f[1] AS id, 'vertice_' || f[1] AS name FROM (SELECT {_FIELDS} AS f FROM link_lines) WHERE len(f) > 0
"""

LINK_EDGES_SQL = f"""
SELECT f[1] AS src, unnest(f[2:]) AS dst FROM (SELECT {_FIELDS} AS f FROM link_lines) WHERE len(f) > 1
"""

LINK_DEGREES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL})
SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id
"""

PAGES_BOTH_SIDES_SQL = f"""
SELECT id FROM ({LINK_VERTICES_SQL}) INTERSECT SELECT dst FROM ({LINK_EDGES_SQL})
"""


def _rank_rounds_sql(rounds: int, start: str, damping: float, edges: str) -> str:
    """Unrolled rank rounds as SQL CTEs r0..r<rounds> over views v (id) and w (src, dst, out)."""
    ctes = [f"r0 AS (SELECT id, {start} AS rank FROM v)"]
    for t in range(1, rounds + 1):
        ctes.append(
            f"r{t} AS MATERIALIZED (SELECT v.id, {1 - damping} + {damping} * coalesce(s.x, 0) AS rank FROM v LEFT JOIN "
            f"(SELECT w.dst, sum(p.rank / w.out) AS x FROM w JOIN r{t - 1} p ON w.src = p.id GROUP BY w.dst) s "
            f"ON s.dst = v.id)"
        )
    return (
        f"v AS (SELECT DISTINCT id FROM ({LINK_VERTICES_SQL})), e AS ({edges}), "
        "w AS (SELECT e.src, e.dst, o.out FROM e JOIN (SELECT src, count(*) AS out FROM e GROUP BY src) o USING (src)), "
        + ", ".join(ctes)
    )


PAGERANK_HISTORY_SQL = (
    "WITH "
    + _rank_rounds_sql(29, "1.0 / (SELECT count(*) FROM v)", 0.85, LINK_EDGES_SQL)
    + ", hist AS ("
    + " UNION ALL ".join(f"SELECT id, {t} AS iteration, rank FROM r{t}" for t in range(30))
    + ") SELECT id AS page, iteration::BIGINT AS iteration, rank AS pagerank, "
    "rank / sum(rank) OVER (PARTITION BY iteration) AS perc_rank FROM hist"
)

_INNER_EDGES_SQL = (
    f"SELECT * FROM ({LINK_EDGES_SQL}) WHERE src IN (SELECT id FROM ({LINK_VERTICES_SQL})) "
    f"AND dst IN (SELECT id FROM ({LINK_VERTICES_SQL}))"
)

PAGERANK_FINAL_SQL = (
    "WITH "
    + _rank_rounds_sql(30, "1.0", 0.85, _INNER_EDGES_SQL)
    + " SELECT id, rank * (SELECT count(*) FROM r30) / (SELECT sum(rank) FROM r30) AS pagerank FROM r30"
)

RANK_REPORT_SQL = (
    f"WITH f AS ({PAGERANK_FINAL_SQL}) SELECT (row_number() OVER (ORDER BY pagerank DESC, id))::BIGINT AS position, "
    "id, pagerank, pagerank / (SELECT sum(pagerank) FROM f) AS share FROM f"
)

LATEST_RANK_PER_VERTEX_SQL = f"SELECT * FROM ({PAGERANK_HISTORY_SQL}) WHERE iteration = 29"

EDGE_CONTRIBUTIONS_SQL = (
    f"WITH h AS ({PAGERANK_HISTORY_SQL}), e AS ({LINK_EDGES_SQL}), "
    "o AS (SELECT src, count(*) AS out FROM e GROUP BY src) "
    "SELECT e.src, e.dst, h.pagerank / o.out AS contribution FROM e JOIN o USING (src) "
    "JOIN h ON h.page = e.src AND h.iteration = 29"
)
