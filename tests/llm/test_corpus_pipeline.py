"""Each pipeline stage keeps what it should; texts are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from quarry.llm.personal_data import pattern_spans


def test_stages_over_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stored = docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [{r.doc_id for r in stored.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.simpleString() == stored.schema.simpleString()
        docs = docs.checkpoint()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = [d for d in kept[0] if labels.get(d) == 1]
    assert sum(d in kept[1] for d in good) > 0.99 * len(good)
    assert sum(d in kept[1] for d in kept[0] if labels.get(d) == 0) < 0.05 * len(good)
    assert kept[4] == kept[3] < kept[2] < kept[1]
    texts = [r.text for r in docs.collect()]
    assert not any(pattern_spans(t) for t in texts) and any("[EMAIL]" in t for t in texts)
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept[4]


def test_odd_columns_and_no_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(1, "some plain text " * 9, "s", "k"), (1, None, None, None), (None, "", "s", "k"), (2, "some plain text " * 9, "s", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kept string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
        out = stage(spark, docs, folder)
        assert name == "packing" or out.columns == docs.columns
        assert out.count() >= 2 or name == "quality"


def test_repeated_ids_lose_no_text(spark, data_root):
    one, two = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")  # made up for the test
    rows = [(3, one), (5, one), (5, two), (5, two), (None, two), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [r.text for r in corpus_pipeline.keep_one_of_each_group(spark, docs, data_root).collect()]
    assert sorted(kept, key=str) == sorted([one, two, None, ""], key=str)
