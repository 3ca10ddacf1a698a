"""Quality scores separate held-out good and bad texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.quality import document_quality, fit, held_out, score_texts, train


def test_held_out_accuracy_on_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = document_quality(spark, folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = got.join(labels, "doc_id").filter("held_out").collect()
    bad, good = [[r for r in rows if r.quality == q] for q in (0, 1)]
    assert np.mean([r.predicted == 0 for r in bad]) > 0.95
    assert np.mean([r.predicted == 1 for r in good]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # made up for the test
    good = [f"the cat {i} sat on the mat and it was a good day" for i in range(40)]
    bad = [f"buy$$$ now%%% {i} cheap$$$ pills%%% win$$$ cash" for i in range(40)]
    texts = [*good, *bad, None, "", "x", "the " * 100_000, good[0]]
    docs = spark.createDataFrame([(i if i else None, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, quality double")
    marks = [(i, int(i < 40), 1) for i in range(1, 80)] + [(5, None, 1), (None, 0, 1), (6, 1, 1), (9999, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, text int")
    rows = score_texts(docs, train(docs, labels)).collect()
    assert len(rows) == len(texts)
    by_text = {r.text: r.score for r in rows}
    assert by_text[None] == by_text[""]
    assert min(by_text[t] for t in good) > max(by_text[t] for t in bad)


def test_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert score_texts(docs, train(docs, none)).first().score == pytest.approx(0.5)
    assert score_texts(docs.limit(0), train(docs.limit(0), none)).count() == 0
    assert fit([np.array([1])] * 9, np.ones(9, int)).score(np.array([1])) > 0.9


def test_held_out_is_about_a_fifth(spark):
    assert 1800 < spark.range(10_000).filter(held_out(F.col("id"))).count() < 2200
