"""Exact nearest vectors by inner product, without scoring every pair.

A vector is summed up by the mean and deviation of each of its segments.  From
these alone follows the highest inner product two vectors can have:

    sum over segments of length * (mean * mean' + deviation * deviation')

Few long segments give a loose bound for all candidates at once; those that can
still reach a query's best results are bounded again with more, shorter
segments, and only the survivors are scored exactly.

Queries and candidates are cut into blocks, and each pair of blocks is a task of
its own that returns its best results only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SEGMENTS = (4, 16)  # coarse to fine
BLOCK = 8192  # rows of one side in one task
GROUP = 64  # queries of a block that are compared at once


def summary(v: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, so scaled that the inner
    product of two summaries is the bound."""
    edges = np.linspace(0, v.shape[1], min(segments, v.shape[1]) + 1).astype(int)
    parts = [v[:, a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.stack([f(p) * np.sqrt(p.shape[1]) for p in parts for f in (lambda p: p.mean(1), lambda p: p.std(1))], axis=1)


def best_in_block(query: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, other id, score) of each query's ``k`` highest scores among ``others``, all where
    fewer; equal scores by smaller id.  A query is not compared with its own id.

    Vectors hold whole numbers as floats, which multiply fastest and stay exact
    up to 2**53; where a score could be larger, integers are used."""
    if not np.abs(query).max() * np.abs(others).max() * query.shape[1] < 2**53:
        query, others = query.astype(np.int64), others.astype(np.int64)
    coarse, fine = ([summary(v.astype(float, copy=False), n) for n in SEGMENTS] for v in (query, others))
    out = []
    for first in range(0, len(query), GROUP):
        group = slice(first, first + GROUP)
        bounds = coarse[0][group] @ fine[0].T
        bounds[ids[group, None] == other_ids] = -np.inf
        start = np.argpartition(-bounds, min(k, len(others)) - 1)[:, :k]
        # no result below these few can matter; rounding must not rule out an equal one
        least = np.array([[(others[rows] @ v).min() - 0.5] for rows, v in zip(start, query[group], strict=True)])
        whole = (start.shape[1] == k) & (np.take_along_axis(bounds, start, 1) > -np.inf).all(axis=1, keepdims=True)
        least = np.where(whole, least, -np.inf)  # all matter where fewer than k can be compared
        left = (bounds >= least) & (bounds > -np.inf)
        left &= coarse[1][group] @ fine[1].T >= least
        # one product for the whole group, unless the bounds leave each query only a few
        scores = query[group] @ others.T if left.mean() > 0.1 else None
        for q, rows in enumerate(map(np.flatnonzero, left)):
            score = others[rows] @ query[first + q] if scores is None else scores[q, rows]
            if len(rows) > k:
                high = score >= np.partition(score, -k)[-k]
                rows, score = rows[high], score[high]
            best = np.lexsort((other_ids[rows], -score))[:k]
            out += zip([int(ids[first + q])] * len(best), other_ids[rows][best].tolist(), score[best].astype(np.int64).tolist(), strict=True)
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` other vectors with the highest score for each row that ``is_query`` marks.

    Components x count as floor(scale * x); the score is their integer inner
    product.  Returns query_id, rank (from 1), vec_id and score, ties by smaller
    id.  Vectors that are null, empty or hold a null or non-finite component take
    no part, nor do rows without an id; only vectors of one length are compared.
    Rows that repeat an id count each, but never as neighbours of that id.
    """
    c = F.col
    rows = vectors.select(c(id_col).alias("id"), c(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")).filter(
        c("id").isNotNull() & (F.size(c("v")) > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // BLOCK) or 1
    spread = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    queries = rows.filter("q").select("id", "v", F.size("v").alias("length"), own(query_blocks).alias("a"), spread(blocks).alias("b"))
    others = rows.select("id", "v", F.size("v").alias("length"), own(blocks).alias("b"), spread(query_blocks).alias("a"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        v = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
        return np.floor(scale * v).reshape(table.num_rows, -1), table["id"].to_numpy()

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_in_block(*matrix(left), *matrix(right), k) if left.num_rows and right.num_rows else []
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("query_id", "vec_id", "score"))})

    key = ("length", "a", "b")
    found = queries.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(c("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all stored embeddings for every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
