"""Vectorised word hashes agree exactly where the words do."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.word_hashes import WordHasher, window_hashes


def all_hashes(texts, fold_case=False):
    out = []
    for b in WordHasher(fold_case).blocks(pa.array(texts, pa.string())):
        for i in range(b.rows.stop - b.rows.start):
            words = range(b.word_at[i], b.word_at[i + 1])
            base = bytes(b.data)
            out.append([(base[b.start[w] : b.end[w]].decode(), int(b.hash[w])) for w in words])
    return out


@pytest.mark.parametrize("fold_case", [False, True])
def test_words_and_their_hashes(fold_case):
    rng = random.Random(2)
    texts = [None, "", " ", "a", "ab", "a b", "é\xa0É"] + ["".join(rng.choices("aAbB \n\té漢\xa0", k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["x " * 700_000, "tail"]
    seen = {}
    for text, got in zip(texts, all_hashes(texts, fold_case), strict=True):
        assert [w for w, _ in got] == re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for word, h in set(got):
            if fold_case:
                word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def test_sliced_arrays():
    assert [len(x) for x in all_hashes(pa.array(["a b", "c", None, "d e f"]).slice(1))] == [1, 0, 3]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 7, 8, 13])
def test_window_hashes(size):
    words = np.random.default_rng(0).integers(0, 3, 4000)
    got = window_hashes(np.array([5, 7, 1 << 63], np.uint64)[words], size)
    assert len(got) == 4000 - size + 1
    by_hash = {}
    for i, h in enumerate(got):
        by_hash.setdefault(int(h), set()).add(tuple(words[i : i + size]))
    assert all(len(v) == 1 for v in by_hash.values())
    assert len(by_hash) == len({tuple(words[i : i + size]) for i in range(len(got))})
    assert len(window_hashes(np.zeros(size - 1, np.uint64), size)) == 0
