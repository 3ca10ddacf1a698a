"""Nearest vectors against a score of every pair."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vector_search as module
from quarry.llm.vector_search import embedding_neighbours, nearest_vectors


def expected(rows, k, every):
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in sound:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in sound if i != q and len(b) == len(a))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("block", [8192, 70])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = np.random.default_rng(0)
    vectors = [rng.normal(0, 0.2, 24).astype(np.float32).tolist() for _ in range(250)]
    vectors += [vectors[3]] * 60 + [[0.0] * 24] * 5 + [[1.0, 2.0]] * 3 + [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows = [*enumerate(vectors), (None, vectors[0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = {tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 4 == 0, k=7).collect()}
    assert got == expected(rows, 7, 4)


@pytest.mark.parametrize("lengths, size", [(0, 0.2), (2, 0.2), (0, 2.0**21)], ids=["alike", "uneven", "beyond exact floats"])
def test_groups_of_queries_equal_all_pairs(lengths, size):
    """Whether the bounds leave most vectors or few, and where a score needs more digits than a float has."""
    rng = np.random.default_rng(1)
    vectors = np.floor(64 * rng.normal(0, size, (400, 24)) * rng.lognormal(0, lengths, (400, 1)))
    vectors[200:230] = vectors[7]  # equal scores
    ids = np.arange(400) % 390  # some ids come twice
    got = module.best_in_block(vectors[:150], ids[:150], vectors, ids, 9)
    whole = [[int(x) for x in v] for v in vectors]
    wanted = []
    for q in range(150):
        scores = sorted((-sum(x * y for x, y in zip(whole[q], v, strict=True)), int(i)) for i, v in zip(ids, whole, strict=True) if i != ids[q])
        wanted += [(int(ids[q]), i, -s) for s, i in scores[:9]]
    assert got == wanted


def test_no_rows_and_stored_embeddings(spark, data_root):
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in embedding_neighbours(spark, folder).collect()} == expected(rows, 20, 20)
