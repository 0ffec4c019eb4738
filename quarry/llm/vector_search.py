"""Exact nearest vectors by inner product, as tiled matrix products.

Vectors are packed into tiles, every tile of queries meets every tile of candidates, and one matrix product gives
all scores of a pair of tiles.  Each task keeps only the best candidates per query, and the partial lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

TILE_SCHEMA = "size int, peak double, ids binary, tile binary"
HIT_SCHEMA = "query_id long, vec_id long, score long"


def _tiles(vectors: DataFrame, scale: float, rows: int) -> DataFrame:
    """Vectors of ``(vec_id, embedding)`` as whole numbers, up to ``rows`` of one length in each tile."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list] = {}
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
                by_size.setdefault(len(vector.values), []).append((vec_id, vector.values.to_numpy(zero_copy_only=False)))
            for size, found in by_size.items():
                for a in range(0, len(found), rows):
                    part = found[a : a + rows]
                    tile = np.floor(np.array([x for _, x in part], np.float64).reshape(len(part), size) * scale)
                    ids = np.array([x for x, _ in part], np.int64)
                    yield pa.RecordBatch.from_pylist([{"size": size, "peak": float(np.abs(tile).max(initial=0)), "ids": ids.tobytes(), "tile": _narrow(tile).tobytes()}], schema)

    schema = pa.schema([("size", pa.int32()), ("peak", pa.float64()), ("ids", pa.binary()), ("tile", pa.binary())])
    number = F.col("embedding").cast("array<double>")
    bad = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select("vec_id", number.alias("embedding")).where("vec_id is not null and embedding is not null").where(~bad)
    return whole.mapInArrow(pack, TILE_SCHEMA)


def _narrow(tile: np.ndarray) -> np.ndarray:
    return tile.astype(np.float32) if np.abs(tile).max(initial=0) < 1 << 24 else tile


def _read(tile: bytes, n: int, size: int) -> np.ndarray:
    return np.frombuffer(tile, np.float32 if len(tile) == 4 * n * size else np.float64).reshape(n, size)


def _products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """All inner products, in the fastest arithmetic that is exact up to ``bound``."""
    if bound < 1 << 24:
        return (a @ b.T).astype(np.int64)
    if bound < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of one query, ties to smaller ids."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= cut)
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_neighbours(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 64.0, rows: int = 2048) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the highest inner product, ranks from 1.

    Both tables hold ``(vec_id, embedding)``; components are multiplied by ``scale`` and rounded down, so scores are whole numbers and ties
    exact; ties go to the smaller ``vec_id``.  A vector never matches its own id.  Null ids, null vectors and vectors with null or
    non-finite components take no part, and only vectors of equal length meet.  A repeated id appears once for each row.
    Scores must fit 64 bits.  Further columns are ignored; an empty side gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, best = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_ids"] != held:
                    yield from _hits(held, best)
                    held, best = row["q_ids"], {}
                ids, others = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                size = row["size"]
                scores = _products(_read(row["q_tile"], len(ids), size), _read(row["tile"], len(others), size), row["q_peak"] * row["peak"] * max(1, size))
                for n, query in enumerate(ids.tolist()):
                    own = others != query
                    found = _best(others[own], scores[n][own], k)
                    best[n] = _best(*map(np.concatenate, zip(best[n], found, strict=True)), k) if n in best else found
        yield from _hits(held, best)

    # Candidate tiles are dealt to groups and every query tile goes to each of them, so the pairs are spread over as many tasks.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _tiles(queries, scale, rows).select(F.col("size").alias("q_size"), F.col("peak").alias("q_peak"), F.col("ids").alias("q_ids"), F.col("tile").alias("q_tile"))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(groups, "group")
    tiles = _tiles(vectors, scale, rows).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")).repartition(groups, "group")
    pairs = asked.join(tiles, "group").where("q_size = size").select("q_ids", "q_tile", "q_peak", "size", "peak", "ids", "tile")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = pairs.mapInArrow(search, HIT_SCHEMA)
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _hits(ids: bytes | None, best: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if best:
        query = np.frombuffer(ids, np.int64)
        yield pa.record_batch([np.repeat(query[list(best)], [len(x) for x, _ in best.values()]), *map(np.concatenate, zip(*best.values(), strict=True))], ["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)
