"""Personal data spans; every address and number here is made up for the test."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import personal_data as module
from quarry.llm import sequence_tagger
from quarry.llm.personal_data import (
    CLASSES,
    allowed_moves,
    document_personal_data,
    find_personal_data,
    made_up_examples,
    pattern_spans,
    redact,
    tagged_spans,
    train_tagger,
)


def plain_spans(text):
    """The same rules as plain regular expressions, which are slow on long runs."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    for alphabet in ("a@.-_ é", "1.20 ", "19-4 8", "+1 (5)-2.", "a1@.+- "):
        for _ in range(6000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("4111 1111-1111 1111") == [("card", 0, 19)]


def test_long_runs_take_linear_time():
    assert pattern_spans("x" * 300_000 + "1" * 300_000 + "." * 300_000 + "+1" * 100_000) == []


def test_gradient_equals_differences():
    rng = np.random.default_rng(0)
    x, y, allowed = rng.integers(0, 5, (3, 7)), np.array([[0, 1, 2, 0, 3, 4, 0]] * 3), allowed_moves()[:5, :5]
    weights = {k: v.astype(np.float64) for k, v in sequence_tagger.new_weights(5, 5, 4, rng).items()}
    _, gradient = sequence_tagger.gradient(x, y, weights, allowed)
    for name, w in weights.items():
        at = tuple(n // 2 for n in w.shape)
        losses = []
        for change in (1e-5, -2e-5):
            w[at] += change
            losses.append(sequence_tagger.gradient(x, y, weights, allowed)[0])
        w[at] += 1e-5
        assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_tagger_finds_held_out_forms():
    weights = train_tagger(made_up_examples(500, seed=1))
    held_out = made_up_examples(100, seed=2)
    found = tagged_spans([t for t, _ in held_out], weights)
    right = sum(len(set(f) & set(s)) for f, (_, s) in zip(found, held_out, strict=True))
    assert right >= 0.9 * sum(len(s) for _, s in held_out)
    assert right >= 0.95 * sum(len(f) for f in found)


def test_local_phone_numbers_all_over_the_table(spark):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    phones = [rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}"]) for _ in range(1000)]
    texts = [f"Please call the office at {p} before noon, room {number(2)}, or come by on 2024-0{i % 9 + 1}-15." for i, p in enumerate(phones)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = [[r.text[s.start : s.end] for s in r.spans] for r in rows]
    assert sum(phones[r.doc_id] in f for r, f in zip(rows, found, strict=True)) >= 900
    assert sum(map(len, found)) <= 1050


def test_odd_rows_and_redaction(spark, monkeypatch):
    monkeypatch.setattr(module, "train_tagger", lambda _: sequence_tagger.new_weights(CLASSES, 9, 4, np.random.default_rng(0)))
    texts = [None, "", "no data", "🙂 write a.b@c.org or a@b.co, +1 (212) 555-0100.", "10.0.0.1", "a@b.co" * 2000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], "doc_id long, text string, kind string")
    found = find_personal_data(df)
    rows = found.select("*", F.transform("spans", lambda s: s.regular).alias("r"), redact("text").alias("clean")).orderBy("doc_id").collect()
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.regular] == plain_spans(r.text or "") and r.kind == "x"
    assert [r.clean for r in rows[:5]] == [None, "", "no data", "🙂 write [EMAIL] or [EMAIL], [PHONE].", "[IP]"]
    assert find_personal_data(df.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = [":".join(map(str, s)) for s in plain_spans(texts[r.doc_id] or "")]
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)
        assert set(base) <= set(r.spans.split(",")) if base else True


def test_long_irregular_address_at_any_position():
    weights = train_tagger(made_up_examples(500))
    address = "maximiliane.hohenstein-oldenburg77 @ university-hospital.example.org"  # made up for the test
    filler = "the report was sent on to all of us and then we wrote back at once to say that " * 3
    for at in range(0, 120, 7):
        (spans,) = tagged_spans([f"{filler[:at]} {address} {filler}"], weights)
        assert ("email", at + 1, at + 1 + len(address)) in spans
