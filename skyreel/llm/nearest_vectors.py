"""Exact top-k search by inner product with bounds from segment means and deviations.

A vector is cut into segments. Their means and deviations bound an inner product from above (which
bounds the distance from below). Wide segments are tried first, narrow ones on what they leave, and
only the survivors' products are computed. How many candidates the bounds rule out depends on the
vectors: many where components rise and fall together, hardly any where they are independent. The
result is exact either way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors of one task: candidates and queries are each dealt into blocks of about this many.
CANDIDATES, QUERIES = 8192, 1024
SEGMENTS = (4, 16)


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and the components of ``embedding`` times ``scale``, rounded down, as ``vector``.

    Rows without an id, and vectors that are null, empty or hold null or non-finite components, are
    left out. Inner products must stay below 2^52.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Features whose inner product is at least that of the vectors.

    Within a segment of m components, x.y = m * mean(x) * mean(y) + (the deviations' product), and
    the latter is at most the product of the deviations' lengths.
    """
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    sizes = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat((vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1)
    return np.hstack((means * np.sqrt(sizes), np.sqrt(squares)))


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's best ``k`` of the candidates: query_id, vec_id, score."""
    (query_ids, q), (ids, x) = (
        (np.array(t["vec_id"]), np.array(t["vector"].combine_chunks().flatten(), float).reshape(len(t), -1))
        for t in (queries, candidates)
    )
    found: list[tuple[np.ndarray, ...]] = []
    if len(q) and len(x):
        levels = [(segment_features(q, n), segment_features(x, n)) for n in SEGMENTS]
        coarse = levels[0][0] @ levels[0][1].T
        for i, query_id in enumerate(query_ids):
            others = ids != query_id
            bound = np.where(others, coarse[i], -np.inf)
            first = np.argpartition(-bound, min(4 * k, len(x)) - 1)[: 4 * k]
            scores = np.sort((x[first] @ q[i])[others[first]])
            # Scores are whole numbers, so half a unit covers the bounds' rounding errors.
            least = scores[-k] - 0.5 if len(scores) >= k else -np.inf
            left = np.flatnonzero((bound >= least) & others)
            for of_queries, of_candidates in levels[1:]:
                left = left[of_candidates[left] @ of_queries[i] >= least]
            scores = x[left] @ q[i]
            best = np.lexsort((ids[left], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[left][best], scores[best].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables come from ``integer_vectors``. A query isn't compared with rows of its own id, nor
    with vectors of another length; ties go to the smaller vec_id; fewer candidates give fewer
    rows. An id stored several times counts once in either table, with the least of its vectors.
    Queries and candidates meet block by block, each block pair in its own task.
    """
    candidate_blocks, query_blocks = (
        max(1, -(-table.count() // size)) for table, size in ((vectors, CANDIDATES), (queries, QUERIES))
    )

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        once = table.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        return once.withColumns(
            {own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "dimensions": F.size("vector")}
        ).withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)")))

    pair = ["dimensions", "query_block", "candidate_block"]
    found = (
        dealt(queries, "query_block", query_blocks, "candidate_block", candidate_blocks)
        .groupBy(*pair)
        .cogroup(dealt(vectors, "candidate_block", candidate_blocks, "query_block", query_blocks).groupBy(*pair))
        .applyInArrow(lambda q, c: search_block(q, c, k), "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
