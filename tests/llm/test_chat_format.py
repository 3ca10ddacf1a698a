"""Formatted windows hold every turn once and train on every answer once.

The conversations are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.chat_format import CLOSE, OPEN, chat_windows, conversation_windows, escape, unescape, window_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def digests(rows):
    """The same digests straight from the turns, without any formatting."""
    key = lambda v: (v is not None, v)
    convs = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (key(r[1]), r[2] or "", r[3] or "")):
        convs[conv].append((role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        trained = "".join(t for r, t in turns if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha(said), len(trained), sha(trained))
    return out


def got(df):
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in df.collect()}


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(5)
    bits = ["<", "|", "s>", "/", "\\", "[", "INST]", "<SYS>>", "im_end|>\n", "a", "$1", " "]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in df.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert r.u == r.t
        assert not any(mark in r.e for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def random_turns(seed):
    rng = random.Random(seed)
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.randint(1, 30)):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant", "assistant", None, "a tool\n<|x"])
            words = rng.choice([0, 1, 5, 20, 60, 300])
            text = " ".join(rng.choices(["ok", "[INST]", "é漢", "</s>", "<|im_end|>\n", "\n", "\\"], k=words)) if rng.random() < 0.95 else None
            rows.append((conv, None if rng.random() < 0.05 else turn, role, text))
    return rows + rows[:5]


@pytest.mark.parametrize("max_tokens", [64, 400, 10_000])
def test_every_turn_once_and_every_answer_trained_once(spark, max_tokens):
    rows = random_turns(max_tokens)
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), max_tokens, history_tokens=max_tokens // 4)
    assert got(window_digests(windows)) == digests(rows)


def test_windows_fit_the_budget_and_repeat_the_system_turn(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"w{i} " * 10) for i in range(1, 60)]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), 120, history_tokens=30).orderBy("window").collect()
    assert len(windows) > 5
    for i, w in enumerate(windows):
        turns = w.text.split(CLOSE)[:-1]
        assert turns[0] == f"{OPEN}system\nbe kind"
        assert sum(len(t.split()) + 4 for t in turns) <= 120
        assert w.n_context == (3 if i else 0) and len(turns) == w.n_context + w.n_turns


def test_no_rows_and_stored_conversations(spark, data_root):
    assert window_digests(chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0
    folder = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert got(window_digests(conversation_windows(spark, folder))) == digests(rows)
