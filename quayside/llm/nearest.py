"""Exact top-k search by inner product: columnar branch and bound.

Candidates are laid out by dimension.  A block of queries adds up its scores over one block
of dimensions after the other.  What the remaining dimensions can still add is bounded by the
product of the remaining masses (Cauchy-Schwarz); a candidate that can't reach a query's
k-th best score any more goes, and the survivors are compacted.

Components are whole numbers, so scores are exact.  Vectors that are null, or hold a null,
NaN or infinite component take no part.  Shorter vectors count as padded with zeros.  Ties
go to the smaller id.  Of query rows with one id the least vector counts; candidate rows with
one id are candidates each.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import workers_can_import

#: Rows of a block, for queries and for candidates.
QUERY_ROWS, CANDIDATE_ROWS, DIMENSIONS = 512, 16_384, 16


def whole_numbers(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """``id, x``: the usable vectors, each component as floor(scale * component)."""
    x = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & ~unusable).select(
        F.col("vec_id").alias("id"), x.alias("x"))


def _matrix(rows: list, width: int) -> np.ndarray:
    """The vectors as columns, one row for each dimension."""
    out = np.zeros((width, len(rows)))
    lengths = np.array(list(map(len, rows)))
    for n in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == n)
        out[:n, same] = np.stack([rows[k] for k in same]).T
    return out


def best_of_block(query_id: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the best ``k`` candidates of a block: query, candidate, score.

    Both matrices hold one row for each dimension.
    """
    width = len(queries)
    # Sums of products below 2 ** 53 are exact in doubles; larger ones need Python's integers.
    if width * np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) >= 2.0**53:
        queries, candidates = ([[int(v) for v in row] for row in m] for m in (queries, candidates))
        queries, candidates = np.array(queries, object), np.array(candidates, object)
        scores = queries.T @ candidates
        alive = np.broadcast_to(np.arange(len(ids)), scores.shape)
        return _top(query_id, ids[alive], scores, k)
    edges = [*range(0, width, DIMENSIONS), width]
    mass_q = np.sqrt(np.stack([np.square(queries[e:]).sum(0) for e in edges]))
    mass_c = np.sqrt(np.stack([np.square(candidates[e:]).sum(0) for e in edges]))
    # A query's own rows can't raise its bound.
    scores, alive = np.where(query_id[:, None] == ids, -np.inf, 0.0), np.arange(len(ids))
    for block, (a, b) in enumerate(zip(edges, edges[1:])):
        scores += queries[a:b].T @ candidates[a:b, alive]
        if len(alive) > max(4 * k, 1) and b < width:
            spread = mass_q[block + 1][:, None] * mass_c[block + 1][alive][None, :] * (1 + 1e-9) + 1e-6
            least = -np.partition(-(scores - spread), k - 1, axis=1)[:, k - 1]
            keep = (scores + spread >= least[:, None]).any(0)
            if keep.mean() < 0.8:
                scores, alive = scores[:, keep], alive[keep]
    return _top(query_id, np.broadcast_to(ids[alive], scores.shape), scores, k)


def _top(query_id: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    out = []
    for q, own, score in zip(query_id, ids, scores):
        other = np.flatnonzero(own != q)
        if len(other) > k:
            least = np.partition(score[other], len(other) - k)[len(other) - k]
            other = other[score[other] >= least]
        order = other[np.lexsort((own[other], -score[other]))][:k]
        out.append((np.full(len(order), q), own[order], score[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``candidates (id, x)`` for each of ``queries (id, x)``.

    A query's own id is no candidate.  Both sides are dealt into blocks of bounded size; each block of
    queries meets each block of candidates once, and only the best ``k`` of a block are handed on.
    """
    spark = candidates.sparkSession
    workers_can_import(spark)
    queries = queries.groupBy("id").agg(F.min("x").alias("x"))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = max(1, -(-candidates.count() // CANDIDATE_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select(deal(query_blocks).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("c"),
                          "id", "x")
    right = candidates.select(deal(blocks).alias("c"), "id", "x").withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select("q", "c", "id", "x")

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(a.x.map(len).max(), b.x.map(len).max())
        found = best_of_block(a.id.to_numpy(), _matrix(a.x.tolist(), width), b.id.to_numpy(),
                              _matrix(b.x.tolist(), width), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found))).astype("int64")

    found = (left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
