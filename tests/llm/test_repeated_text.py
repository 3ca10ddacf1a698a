"""Removal of repeated passages against a direct search in plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm.repeated_text import SentPairs, documents_without_repeats, level_lengths, remove_repeated


def expected(rows, size):
    """(doc_id, words, words removed, kept text) of each row."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), ws in zip(rows, words, strict=True):
        if doc is not None:
            for i in range(len(ws) - size + 1):
                key = tuple(ws[i : i + size])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), ws in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(ws) - size + 1):
            if doc is not None and first[tuple(ws[i : i + size])] < doc:
                gone.update(range(i, i + size))
        out.append((doc, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return Counter(out)


def random_rows(seed, size):
    """Texts made of a few shared passages, random words and runs of one word."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "é", "漢", "c\xa0c"]) + str(rng.randint(0, 30))
    passages = [[word() for _ in range(rng.randint(size - 2, 3 * size))] for _ in range(12)]
    rows = [(None, None), (0, None), (1, ""), (2, " \n")]
    for doc in range(3, 150):
        ws = []
        for _ in range(rng.randint(0, 4)):
            ws += rng.choice(passages)[rng.randint(0, 3) :] if rng.random() < 0.5 else [word() for _ in range(rng.randint(0, 20))]
            ws += ["same"] * rng.choice([0, 0, 0, size + 5])
        rows.append((doc if rng.random() < 0.97 else None, "".join(w + rng.choice([" ", "\n", " \t"]) for w in ws)))
    return rows + rows[20:40]


@pytest.mark.parametrize("size", [2, 13, 30])
def test_equals_a_direct_search(spark, size):
    rows = random_rows(size, size)
    df = spark.createDataFrame([(d, t, 0, 0) for d, t in rows], "doc_id long, text string, hash int, found int").repartition(5)
    assert Counter(tuple(r) for r in remove_repeated(df, size).collect()) == expected(rows, size)


def test_levels_double():
    assert level_lengths(13) == [7, 13] and level_lengths(50) == [7, 13, 25, 50] and level_lengths(2) == [2]


def test_no_rows_and_stored_documents(spark, data_root):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = Counter(tuple(r) for r in documents_without_repeats(spark, folder).collect())
    assert got == Counter({(d, n, g, hashlib.sha256(k.encode()).hexdigest()): c for (d, n, g, k), c in expected(rows, 13).items()})


@pytest.mark.parametrize("smaller", [True, False])
def test_a_common_window_is_compared_few_times(smaller):
    """Pairs left to compare still decide every pair, and a hash in all documents leaves few of them."""
    rng = np.random.default_rng(3)
    sent, pairs = SentPairs(smaller, slots=16), []
    for _ in range(60):
        docs = np.sort(rng.integers(0, 4000, 50))
        h = np.where(rng.random(50) < 0.5, 5, rng.integers(0, 400, 50)).astype(np.uint64)
        pairs += [tuple(r.values()) for r in sent.batch(docs, h).to_pylist()]
    every, compared = {}, {}
    for doc, h, settled in pairs:
        every.setdefault(h, set()).add(doc)
        if settled is None:
            compared.setdefault(h, set()).add(doc)
    for doc, h, settled in pairs:
        decided = lambda docs: min(docs) < doc if smaller else len(docs) > 1
        assert decided(every[h]) == (settled is not None or decided(compared[h]))
    common = [settled for _, h, settled in pairs if h == 5]
    assert sum(s is None for s in common) < len(common)


def test_one_passage_in_every_document(spark):
    rows = [(doc, f"start{doc} " + " ".join(f"w{i}" for i in range(20)) + f" end{doc}") for doc in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        assert Counter(tuple(r) for r in remove_repeated(df).collect()) == expected(rows, 13)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
