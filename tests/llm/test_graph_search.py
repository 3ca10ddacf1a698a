"""Graph search against the inner products of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.graph_search import build_graphs, embedding_graph_neighbours, search_graphs


def exact(rows, k, every):
    """{query id: [(id, score)] of its k nearest}, from all usable pairs."""
    sound = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, a in sound:
        if q % every == 0:
            scores = sorted((-float((a * b).sum()), i) for i, b in sound if i != q and len(b) == len(a))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        own = out.setdefault(r.query_id, [])
        own.append((r.vec_id, r.score))
        assert r["rank"] == len(own)
    return out


def recall(got, wanted):
    return sum(len({i for i, _ in got.get(q, [])} & {i for i, _ in own}) for q, own in wanted.items()) / sum(map(len, wanted.values()))


def test_small_shards_find_all(spark):
    rng = np.random.default_rng(0)
    vectors = [rng.integers(-8, 8, 12).astype(float).tolist() for _ in range(300)]
    vectors += [vectors[3]] * 90 + [[0.0] * 12] * 5 + [[1.0, 2.0]] * 3 + [[4.0] * 3] + [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows = [*enumerate(vectors), (None, vectors[0])]
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, score int, ids string")
    got = found(search_graphs(build_graphs(df, shard_size=80), df.filter("vec_id % 3 = 0"), k=7))
    wanted = exact(rows, 7, 3)
    assert got == {q: own for q, own in wanted.items() if own}  # one vector has no other of its length


@pytest.mark.parametrize("copies", [0, 3_000])
def test_large_shards(spark, copies):
    """Vectors of very different lengths in groups, a third of them equal if ``copies``."""
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (40, 24))
    vectors = (centres[rng.integers(0, 40, 6_000)] + rng.normal(0, 0.5, (6_000, 24))) * rng.uniform(0.2, 2, (6_000, 1))
    rows = list(enumerate([*vectors.tolist(), *[vectors[0].tolist()] * copies]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(search_graphs(build_graphs(df, shard_size=4_000), df.filter("vec_id % 50 = 0"), k=20))
    wanted = exact(rows, 20, 50)
    assert got.keys() == wanted.keys() and all(len(own) == 20 for own in got.values())
    assert recall(got, wanted) > 0.95


def test_no_rows_and_stored_embeddings(spark, data_root):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert search_graphs(build_graphs(none), none).count() == 0
    folder = os.path.join(data_root, "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got, wanted = found(embedding_graph_neighbours(spark, folder)), exact(rows, 20, 20)
    assert got.keys() == wanted.keys() and recall(got, wanted) > 0.95
    scores = {(a, b): float((np.array(x, float) * np.array(y, float)).sum()) for a, x in rows if a in (0, 20) for b, y in rows}
    assert all(s == scores[q, i] for q in (0, 20) for i, s in got[q])
