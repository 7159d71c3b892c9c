"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments, first few, then many.  Segment means and deviations
bound the inner product of two vectors from above, which bounds their distance
from below.  Candidates that can't reach a query's k best so far drop out at each
resolution, and the survivors get exact scores.

Queries and candidates meet in blocks of bounded size, each pair of blocks in one
task.  Null vectors take no part.  Ties go to the smaller id, rows with a query's
own id are no candidates for it, and a repeated query id is answered once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS = 4096, 8192


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations: the product of two rows is at least that of their vectors."""
    size = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1]))).reshape(len(vectors), segments, size)
    return np.hstack([padded.mean(axis=2), padded.std(axis=2)]) * np.sqrt(size)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  resolutions: tuple[int, ...] = (4, 16), group: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's k best candidates."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in resolutions]
    out = []
    for at in range(0, len(queries), group):
        own, own_ids = queries[at:at + group], query_ids[at:at + group]
        bound = levels[0][0][at:at + group] @ levels[0][1].T
        likely = np.unique(np.argpartition(-bound, min(k, len(ids) - 1), axis=1)[:, :k + 1])
        scores = own @ vectors[likely].T
        scores[own_ids[:, None] == ids[likely]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(likely) >= k else np.full(len(own), -np.inf)
        slack = 1e-9 * (1 + np.abs(bound).max(initial=0))
        left = np.flatnonzero((bound >= least[:, None] - slack).any(axis=0))
        for theirs, all_ in levels[1:]:
            left = left[(theirs[at:at + group] @ all_[left].T >= least[:, None] - slack).any(axis=0)]
        scores = own @ vectors[left].T
        scores[own_ids[:, None] == ids[left]] = -np.inf
        for q, row in zip(own_ids, scores):
            kth = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            found = np.flatnonzero((row >= kth) & (row > -np.inf))
            found = found[np.argsort(-row[found], kind="stable")[:k]]
            out.append((np.full(len(found), q), ids[left[found]], row[found]))
    return tuple(map(np.concatenate, zip(*out)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best.

    Both inputs have ``vec_id`` and ``vector``, an array of finite numbers.  Vectors of
    different lengths have no score together.
    """
    queries = queries.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.where("vec_id is not null and vector is not null")
    blocks, slices = -(-queries.count() // QUERY_ROWS), -(-candidates.count() // CANDIDATE_ROWS)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    length = F.size("vector").alias("length")
    asked = queries.select("vec_id", "vector", length, part(blocks).alias("block"), every(slices).alias("slice"))
    offered = candidates.select("vec_id", "vector", length, part(slices).alias("slice"), every(blocks).alias("block"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        matrix = lambda t: np.array(t["vector"].combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1)
        if not asked.num_rows or not offered.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = best_in_block(asked["vec_id"].to_numpy(), matrix(asked), offered["vec_id"].to_numpy(), matrix(offered), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = (asked.groupBy("block", "slice", "length").cogroup(offered.groupBy("block", "slice", "length"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
