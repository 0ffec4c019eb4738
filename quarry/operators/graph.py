"""Link graphs from adjacency lines, degrees, and damped rank iteration (PageRank).

The rank loop is a chain of joins and aggregations.  The edge weights and the
vertex list are hash-partitioned once by their join keys and kept, so each
round shuffles only the rank vector and the partial sums per target; hub
pages are combined on the map side before the shuffle.  Every round is
written to storage and read back, which cuts the lineage, survives lost
executors, and lets a stopped job resume from its last completed round.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import file_system


def adjacency_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-empty space-separated fields of each line; lines without fields are dropped."""
    fields = F.filter(F.split(F.col(col), " "), lambda x: x != F.lit(""))
    return lines.select(fields.alias("fields")).where(F.size("fields") > 0)


def adjacency_vertices(lines: DataFrame, col: str = "value", include_targets: bool = False) -> DataFrame:
    """The first field of every non-blank line, once per id, with ``name`` = 'vertice_' + id.

    With ``include_targets`` ids that appear only as link targets are vertices too.
    """
    fields = adjacency_fields(lines, col)
    ids = fields.select(F.element_at("fields", 1).alias("id"))
    if include_targets:
        ids = fields.select(F.explode("fields").alias("id"))
    ids = ids.distinct()
    return ids.select("id", F.concat(F.lit("vertice_"), F.col("id")).alias("name"))


def adjacency_edges(lines: DataFrame, col: str = "value") -> DataFrame:
    """One ``(src, dst)`` per later field of a line; repeats and self-links are kept."""
    fields = adjacency_fields(lines, col)
    targets = F.slice("fields", 2, F.size("fields") - 1)
    return fields.select(F.element_at("fields", 1).alias("src"), F.explode(targets).alias("dst"))


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree of every id that appears in an edge (a self-link counts twice)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def out_weighted_edges(edges: DataFrame) -> DataFrame:
    """Each edge with ``out``, the out-degree of its source (counting every edge row)."""
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    return edges.join(out, "src").select("src", "dst", "out")


def _committed_attempt(spark: SparkSession, state_dir: str, t: int) -> str | None:
    """A fully written attempt folder of round ``t`` (one with a _SUCCESS marker), or None."""
    fs, round_dir = file_system(spark, _round_dir(state_dir, t))
    if not fs.exists(round_dir):
        return None
    for status in fs.listStatus(round_dir):
        attempt = status.getPath()
        if status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def _round_dir(state_dir: str, t: int) -> str:
    return os.path.join(state_dir, "rounds", f"round={t:06d}")


def _new_attempt(state_dir: str, t: int) -> str:
    """A fresh folder for one attempt at round ``t``; earlier, unfinished attempts are left alone."""
    return os.path.join(_round_dir(state_dir, t), f"attempt-{uuid.uuid4().hex}")


def _claim_state(spark: SparkSession, state_dir: str, digest: str) -> None:
    """Mark ``state_dir`` as holding rounds for this input; raise ValueError if it holds those of another."""
    fs, folder = file_system(spark, state_dir)
    marks = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    marks = [m for m in marks if m.startswith("input-")]
    if not marks:
        fs.create(file_system(spark, os.path.join(state_dir, f"input-{digest}"))[1]).close()
    elif marks != [f"input-{digest}"]:
        raise ValueError(f"{state_dir} holds rounds of other links or settings; use another folder")


def damped_rank_rounds(
    vertices: DataFrame,
    weighted_edges: DataFrame,
    state_dir: str,
    *,
    rounds: int,
    start: float | Column | None = None,
    damping: float = 0.85,
    partitions: int | None = None,
    last_only: bool = False,
) -> DataFrame:
    """Run ``rounds`` synchronous rounds of r(v) = (1 - d) + d * sum(r(u) / out(u)).

    ``vertices`` has ``id``; ``weighted_edges`` has ``src``, ``dst``, ``out``.
    Round 0 gives every vertex ``start`` (1/N when None).  Rank sent to ids
    that are not vertices is lost; a vertex without in-edges gets 1 - d.
    Every round is written to a new folder under ``state_dir``; a stopped
    run is resumed after its last committed round, and nothing already in
    ``state_dir`` is overwritten or removed.  State of other links, vertices,
    ``start`` or ``damping`` is refused with a ValueError.  Returns the whole
    history ``(id, iteration, rank)`` read back from storage, or with ``last_only`` its last round.  Without vertices it has no rows.
    """
    spark = vertices.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    verts = vertices.select("id").repartition(n_parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    weights = weighted_edges.select("src", "dst", "out").repartition(n_parts, "src").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    done: list[str] = []
    try:
        marks = verts.select(F.lit(1).alias("vertex"), F.xxhash64("id").alias("mark")).unionAll(
            weights.select(F.lit(0), F.xxhash64("src", "dst", "out"))
        )
        size = marks.agg(F.coalesce(F.sum("vertex"), F.lit(0)), F.count("*"), F.sum(F.col("mark").cast("decimal(38,0)"))).first()
        _claim_state(spark, state_dir, hashlib.sha256(repr((*size, str(start), damping)).encode()).hexdigest()[:32])
        for t in range(rounds + 1):
            attempt = _committed_attempt(spark, state_dir, t)
            if attempt is None:
                break
            done.append(attempt)
        if not done:
            init = start if start is not None else 1.0 / max(1, size[0])
            init = init if isinstance(init, Column) else F.lit(float(init))
            path = _new_attempt(state_dir, 0)
            verts.select("id", init.cast("double").alias("rank"), F.lit(0).cast("long").alias("iteration")).write.parquet(path)
            done.append(path)
        for t in range(len(done), rounds + 1):
            prev = spark.read.schema(ROUND_SCHEMA).parquet(done[-1]).select("id", "rank")
            sums = (
                weights.join(prev, weights.src == prev.id)
                .groupBy("dst")
                .agg(F.sum(F.col("rank") / F.col("out")).alias("incoming"))
            )
            nxt = verts.join(sums, verts.id == sums.dst, "left").select(
                "id",
                (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                F.lit(t).cast("long").alias("iteration"),
            )
            path = _new_attempt(state_dir, t)
            nxt.write.parquet(path)
            done.append(path)
    finally:
        verts.unpersist()
        weights.unpersist()
    return spark.read.schema(ROUND_SCHEMA).parquet(*done[rounds if last_only else 0 : rounds + 1])


ROUND_SCHEMA = "id string, rank double, iteration bigint"


def with_round_share(history: DataFrame, rank_col: str = "rank", round_col: str = "iteration", out: str = "perc_rank") -> DataFrame:
    """Each rank divided by the total of its round; the per-round totals are a table of one row per round."""
    totals = history.groupBy(round_col).agg(F.sum(rank_col).alias("__total"))
    return history.join(F.broadcast(totals), round_col).withColumn(out, F.col(rank_col) / F.col("__total")).drop("__total")


def pagerank_history(vertices: DataFrame, edges: DataFrame, state_dir: str, damping: float = 0.85, iterations: int = 29) -> DataFrame:
    """Rounds 0..``iterations`` from 1/N, with each page's share of its round: ``(page, iteration, pagerank, perc_rank)``.

    Out-degrees count every edge row of a source, also edges to ids that are
    not vertices.
    """
    # Sources that are not vertices hold no rank, so the rank join drops their edges by itself.
    hist = damped_rank_rounds(vertices, out_weighted_edges(edges), state_dir, rounds=iterations, damping=damping)
    hist = with_round_share(hist)
    return hist.select(F.col("id").alias("page"), "iteration", F.col("rank").alias("pagerank"), "perc_rank")


def pagerank(vertices: DataFrame, edges: DataFrame, state_dir: str, reset: float = 0.15, iterations: int = 30) -> DataFrame:
    """Library-style ranks: edges between vertices only, start 1.0, ``iterations`` rounds, rescaled to sum to N."""
    ids = vertices.select("id")
    inner = edges.join(ids.select(F.col("id").alias("src")), "src", "left_semi").join(
        ids.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    final = damped_rank_rounds(vertices, out_weighted_edges(inner), state_dir, rounds=iterations, start=1.0, damping=1.0 - reset, last_only=True)
    total = final.select(F.sum("rank")).scalar()
    n = final.select(F.count(F.lit(1))).scalar()
    return final.select("id", (F.col("rank") * n / total).alias("pagerank"))


def edge_contributions(edges: DataFrame, ranks: DataFrame, rank_col: str = "pagerank", id_col: str = "page") -> DataFrame:
    """Each edge's source rank divided by its source's out-degree (edges from non-ranked sources dropped)."""
    weights = out_weighted_edges(edges)
    r = ranks.select(F.col(id_col).alias("src"), F.col(rank_col).alias("__rank"))
    return weights.join(r, "src").select("src", "dst", (F.col("__rank") / F.col("out")).alias("contribution"))


def rank_report(ranks: DataFrame, id_col: str = "id", rank_col: str = "pagerank") -> DataFrame:
    """Vertices numbered by falling rank (ties by id) with each one's share of the total rank."""
    from quarry.operators.relational import with_global_position

    total = ranks.select(F.sum(rank_col)).scalar()
    shared = ranks.withColumn("share", F.col(rank_col) / total)
    placed = with_global_position(shared, [F.desc(rank_col), F.asc(id_col)])
    return placed.select("position", id_col, rank_col, "share")
