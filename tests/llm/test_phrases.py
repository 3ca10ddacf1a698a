"""Phrases against plain counting; the texts are made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import phrases as module
from quarry.llm.phrases import document_phrases, find_phrases


def expected(rows, least=30, covered=80, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        scored = []
        for p, a in found.items():
            if 100 * longer[p] < covered * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("crowd,suffixes", [(200, 4_000_000), (10, 300)])
def test_equals_plain_counting(spark, monkeypatch, crowd, suffixes):
    monkeypatch.setattr(module, "CROWD", crowd)
    monkeypatch.setattr(module, "TASK_SUFFIXES", suffixes)
    rng = random.Random(2)
    vocabulary = ["the", "THE", "of", "new", "york", "city", "été", "É", "漢字", "a b", "x" * 300, "it's", "1-2"]
    ends = [" ", " ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " "]
    text = lambda n: "".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1))[0] + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, ""]), text(rng.randrange(60))) for _ in range(400)]
    rows += [("en", "same words again and again"), ("en", "the"), ("de", None), (None, ""), ("fr", " .,\n"), ("en", text(20_000))] * 9 + [("en", "the of. " * 3_000)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(6)
    for options in ({"least": 5}, {"least": 9, "covered": 50, "most": 40}):
        got = sorted(tuple(r) for r in find_phrases(df, **options).collect())
        assert got == expected(rows, **options)


def test_no_rows_and_stored_documents(spark, data_root):
    assert find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    folder = os.path.join(data_root, "sf0.01")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_phrases(spark, folder).collect()) == expected(rows)
