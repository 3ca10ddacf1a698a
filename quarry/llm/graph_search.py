"""Approximate nearest vectors by inner product, over small-world graphs.

Vectors are dealt to shards of bounded size, and each shard has a graph of its
own.  A random few of its vectors form the upper levels; on each level a vector
is linked to near ones that came before it, in different directions, and they to
it.  A search walks down the levels towards the query and then widens to the
``beam`` best vectors it meets.  The best results of all shards are merged.

A graph is stored as one row of flat arrays, so it can be kept as a table and
searched again.  Equal vectors are one node that lists their ids; otherwise a
large group of copies would be linked only among itself.

Larger inner products count as nearer, whatever the lengths of the vectors.  One
more component gives all vectors of a shard the same length, and then the
largest inner product also means the smallest angle, which graphs can follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import checkpoint_table, read_table

SHARD = 16_384  # vectors in one graph
LINKS = 16  # links of a vector to earlier ones on each level; with those back it has up to twice as many
BEAM = 160  # vectors kept while a query is searched
TOGETHER = 512  # vectors handled at once

GRAPH = "length int, shard int, ids array<long>, id_at array<int>, vectors array<double>, level_sizes array<int>, links array<int>"


@dataclass
class Graph:
    ids: np.ndarray  # of all vectors, by node, then ascending
    id_at: np.ndarray  # first id of each node, and the end
    vectors: np.ndarray  # one row per node; nodes of upper levels come first
    levels: list[np.ndarray]  # links per node of a level, from the bottom up; -1 where there are fewer


def even_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that makes them equally long."""
    square = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(square.max(initial=0) - square)]).astype(np.float32)


def spread_links(x: np.ndarray, of: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """For each node ``of``, up to ``most`` of the nodes ``near`` it (nearest first, -1 for none).

    A node is left out if it is nearer to one already chosen than to ``of``, so
    that links lead in different directions.
    """
    own = x[near]
    score = np.matmul(own, x[of][:, :, None])[:, :, 0]
    between = np.matmul(own, own.transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        covered = (chosen & (between[:, j] > score[:, j : j + 1])).any(axis=1)
        chosen[:, j] = (near[:, j] >= 0) & ~covered & (chosen.sum(axis=1) < most)
    out = np.full((len(of), most), -1, np.int32)
    out[np.arange(len(of)).repeat(chosen.sum(axis=1)), (chosen.cumsum(axis=1) - 1)[chosen]] = near[chosen]
    return out


def best_columns(score: np.ndarray, most: int) -> np.ndarray:
    """Columns of each row's highest scores, highest first."""
    part = np.argpartition(-score, min(most, score.shape[1]) - 1, axis=1)[:, :most]
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(score, part, 1), axis=1, kind="stable"), 1)


def level_links(x: np.ndarray) -> np.ndarray:
    """Links among the nodes of one level, as if they had come one by one."""
    n = len(x)
    back = np.full((n, LINKS), -1, np.int32)
    for first in range(0, n, TOGETHER):
        of = np.arange(first, min(first + TOGETHER, n))
        score = x[of] @ x[: of[-1] + 1].T
        score[np.arange(of[-1] + 1) >= of[:, None]] = -np.inf  # earlier nodes only
        near = best_columns(score, 3 * LINKS)
        near[np.isinf(np.take_along_axis(score, near, 1))] = -1
        back[of] = spread_links(x, of, near, LINKS)
    # both directions, each node's nearest first
    a, b = np.repeat(np.arange(n), LINKS), back.ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((-np.einsum("ij,ij->i", x[a], x[b]), a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    near = np.full((n, 4 * LINKS), -1, np.int32)
    near[a[rank < 4 * LINKS], rank[rank < 4 * LINKS]] = b[rank < 4 * LINKS]
    return np.concatenate([spread_links(x, np.arange(n)[i : i + TOGETHER], near[i : i + TOGETHER], 2 * LINKS) for i in range(0, n, TOGETHER)])


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> Graph:
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
    count = np.diff(np.append(new, len(ids)))
    height = np.random.default_rng(3).geometric(1 - 1 / LINKS, len(new)) - 1
    node = np.argsort(-height, kind="stable")
    id_at = np.concatenate([[0], np.cumsum(count[node])])
    ids = ids[np.repeat(new[node] - id_at[:-1], count[node]) + np.arange(len(ids))]
    vectors = vectors[new[node]]
    x = even_length(vectors)
    return Graph(ids, id_at, vectors, [level_links(x[: (height >= h).sum()]) for h in range(height.max() + 1)])


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best nodes that each query meets on one level, from the nodes ``start`` on; -1 where fewer are met."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True  # no node
    seen[rows, start] = True
    met = np.pad(start, ((0, 0), (0, beam)), constant_values=-1)[:, :beam]
    score = np.where(met >= 0, np.matmul(x[met], queries[:, :, None])[:, :, 0], -np.inf)
    done = met < 0
    while not done.all():
        active = np.flatnonzero(~done.all(axis=1))
        best = np.where(done[active], -np.inf, score[active]).argmax(axis=1)
        done[active, best] = True
        near = links[met[active, best]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        reached = np.where(fresh, np.matmul(x[near], queries[active][:, :, None])[:, :, 0], -np.inf)
        scores = np.concatenate([score[active], reached], axis=1)
        keep = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        score[active] = np.take_along_axis(scores, keep, 1)
        met[active] = np.take_along_axis(np.concatenate([met[active], np.where(fresh, near, -1)], axis=1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), keep, 1)
    return met


def search(graph: Graph, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> Iterator[tuple[int, int, float]]:
    """(query id, id, score) of the ``k`` best vectors met by each query, equal scores by smaller id."""
    x = graph.vectors.astype(np.float32)
    for first in range(0, len(queries), TOGETHER):
        exact = queries[first : first + TOGETHER]
        q = exact.astype(np.float32)
        if len(x) <= beam:  # then all would be met, but for nodes that nothing links to
            met = np.tile(np.arange(len(x)), (len(q), 1))
        else:
            met = np.zeros((len(q), 1), np.int64)
            for links in graph.levels[:0:-1]:
                met = walk(x, links, q, met, min(32, len(links)))
            met = walk(x, graph.levels[0], q, met, beam)
        # sums over one row at a time give equal vectors equal scores
        scores = np.where(met >= 0, (graph.vectors[met] * exact[:, None]).sum(axis=2), -np.inf)
        order = best_columns(scores, k + 1)
        for own, nodes, score in zip(query_ids[first:].tolist(), np.take_along_axis(met, order, 1), np.take_along_axis(scores, order, 1), strict=False):
            found = [(-s, i) for n, s in zip(nodes, score.tolist(), strict=True) if n >= 0 for i in graph.ids[graph.id_at[n] : graph.id_at[n + 1]][: k + 1].tolist() if i != own]
            yield from ((own, i, -s) for s, i in sorted(found)[:k])


def usable(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """(id, v, length) of the rows with an id and a finite vector other than zero."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).withColumn("length", F.size("v"))


def build_graphs(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", shard_size: int = SHARD) -> DataFrame:
    """One row per shard with the graph over its vectors, as flat arrays.

    Vectors of different lengths have graphs of their own.  Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows
    without an id.  An id may occur more than once.
    """
    rows = usable(vectors, id_col, vector)
    sizes = rows.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / shard_size).alias("shards"))
    rows = rows.join(F.broadcast(sizes), "length").withColumn("shard", F.pmod(F.xxhash64("id", "v"), "shards").cast("int"))

    def graph(table: pa.Table) -> pa.Table:
        v = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        g = build_graph(table["id"].to_numpy(), v)
        arrays = [g.ids, g.id_at.astype(np.int32), g.vectors.ravel(), np.array([len(x) for x in g.levels], np.int32), np.concatenate([x.ravel() for x in g.levels])]
        names = ["ids", "id_at", "vectors", "level_sizes", "links"]
        return pa.table({"length": table["length"][:1], "shard": table["shard"][:1], **{n: pa.array([a]) for n, a in zip(names, arrays, strict=True)}})

    return rows.groupBy("length", "shard").applyInArrow(graph, GRAPH)


def search_graphs(graphs: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors that each query finds in all ``graphs`` of its length.

    Returns query_id, rank (from 1), vec_id and score (the inner product in
    double precision), equal scores by smaller id.  A vector with the query's own
    id is no result.  Unusable queries, as in ``build_graphs``, find nothing.
    """
    c = F.col
    graphs = checkpoint_table(graphs)
    flat = [f.name for f in graphs.schema if f.name not in ("length", "shard")]
    asked = usable(queries, id_col, vector).join(F.broadcast(graphs.select("length", "shard")), "length")
    # each shard's graph comes first and all queries stream past it
    both = graphs.select("length", "shard", F.lit(None).cast("long").alias("id"), F.lit(None).cast("array<double>").alias("v"), *flat).unionByName(asked, allowMissingColumns=True)
    both = both.repartition(max(graphs.count(), 1), "length", "shard").sortWithinPartitions("length", "shard", F.asc_nulls_first("id"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            starts = np.flatnonzero(~batch["id"].is_valid().to_numpy(zero_copy_only=False))
            for first, last in zip([0, *starts], [*starts, batch.num_rows], strict=True):
                part = batch.slice(first, last - first)
                if len(part) and first in starts:
                    graph = stored_graph(part)
                    part = part.slice(1)
                if len(part):
                    v = part["v"].flatten().to_numpy().reshape(len(part), -1)
                    rows = list(zip(*search(graph, part["id"].to_numpy(), v, k, beam), strict=True)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.float64())], ["query_id", "vec_id", "score"])

    best = both.mapInArrow(found, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(c("rank") <= k).select("query_id", "rank", "vec_id", "score")


def stored_graph(row: pa.RecordBatch) -> Graph:
    """The graph of a row of ``build_graphs``."""
    ids, id_at, vectors, sizes, links = (row[n].slice(0, 1).flatten().to_numpy() for n in ("ids", "id_at", "vectors", "level_sizes", "links"))
    links = links.reshape(-1, 2 * LINKS)
    ends = np.cumsum(sizes)
    return Graph(ids, id_at, vectors.reshape(len(id_at) - 1, -1), [links[end - size : end] for end, size in zip(ends, sizes, strict=True)])


def embedding_graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest stored embeddings that every twentieth one finds."""
    vectors = read_table(spark, folder, "embeddings")
    return search_graphs(build_graphs(vectors), vectors.filter(F.col("vec_id") % 20 == 0))
