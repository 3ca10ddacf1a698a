"""Near-duplicate groups against a comparison of all pairs in plain Python."""

from __future__ import annotations

import os
import random
import re

import pytest

from quarry.llm import near_duplicates as module
from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import comparison_groups, document_groups, near_duplicates


def expected(rows, words, percent=80):
    sets = {}
    for doc, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        ws = re.findall(r"[^\x20\x09-\x0D]+", low)
        size = min(words, len(ws))
        sets[doc] = {tuple(ws[i : i + size]) for i in range(len(ws) - size + 1)} if ws else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    docs = sorted(sets)
    for a in docs:
        for b in docs:
            if b >= a:
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in docs}


def random_rows(seed):
    """Copies of a few base texts with more and more words changed, and copies of copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "B", "é"]) + str(rng.randint(0, 500))
    texts = [[word() for _ in range(rng.randint(1, 120))] for _ in range(25)]
    for _ in range(350):
        copy = list(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    return [(i, " ".join(t) if rng.random() < 0.8 else "\n".join(t).upper().replace("É", "é")) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " ")]


def got(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("limit", [4_000_000, 500])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(module, "TASK_SHINGLES", limit)  # the small limit cuts clusters into blocks
    rows = random_rows(limit)
    df = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, task int, n_shingles int").repartition(3)
    assert got(near_duplicates(df, words=4)) == expected(rows, 4)


def test_long_chains_are_compared_link_by_link(spark, monkeypatch):
    """Every text shares half its words with the next, so that all are candidates of one another in the end."""
    chain = [(i, " ".join(f"w{j}" for j in range(50 * i, 50 * i + 100))) for i in range(60)]
    rows = chain + [(100 + i, text + " more") for i, text in chain[::7]]
    monkeypatch.setattr(module, "TASK_SHINGLES", 300)
    assert got(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4)) == expected(rows, 4)


def test_only_large_components_are_taken_apart(spark, monkeypatch):
    monkeypatch.setattr(module, "TASK_SHINGLES", 50)
    chain = [(i, 0, 10, [i, i + 1]) for i in range(20)]  # neighbours share a band
    alike = [(i, 100, 10, [500, 501]) for i in range(100, 110)]  # all share both bands
    small = [(i, 200, 10, [900, i]) for i in range(200, 203)]
    members = spark.createDataFrame(chain + alike + small, "node long, component long, n long, bands array<long>")
    groups = {}
    for r in comparison_groups(members).collect():
        groups.setdefault(r.group, set()).add(r.node)
        assert r.n == 10
    assert groups == {**{i + 1: {i, i + 1} for i in range(19)}, 100: set(range(100, 110)), 200: {200, 201, 202}}


def test_odd_rows(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A b  c"), (3, None)]
    out = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").filter("doc_id is not null")).collect())
    assert out == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    alone = near_duplicates(spark.createDataFrame(rows[:1], "doc_id long, text string")).collect()
    assert [tuple(r) for r in alone] == [(None, 1, None, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 199: 199, 200: 199}


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert got(document_groups(spark, folder)) == expected(rows, 4)
