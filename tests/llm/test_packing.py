"""Packed sequences hold every token once, without gaps, in near-minimal number."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import id_cache, pack_documents, packed_documents, plan_sequences

# made up for the test
TEXTS = [
    None, "", " ", "\n", "A b\tc  d\n\ne", "it's THE end...", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "é É ΑΣ Σ", "12 345",
    "a b　c", "long word " * 400, "x" * 700, "漢字かな🙂", "Straße, ÀÉ. ŉ İx Ως, क़. a., b.. ª º µ ÿ Ÿ don't. 1, x2.", "a b\x1cc\x85d",
]


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, size, path=None):
    """``rows`` against each text's own encoding; returns the number of sequences."""
    own = Tokenizer.from_file(path or tokenizer_path())
    wanted = Counter()
    for doc, text in texts:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), size)):
            part = ids[at : at + size]
            wanted[(doc, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


@pytest.mark.parametrize("size", [8, 64])
def test_odd_texts_and_repeated_rows(spark, size):
    texts = [(None if i == 3 else i, t) for i, t in enumerate(TEXTS)] * 3
    df = spark.createDataFrame([(d, t, 1) for d, t in texts], "doc_id long, text string, length long").repartition(5)
    rows = pack_documents(df, tokenizer_path(), size).collect()
    assert check(rows, texts, size) <= sum(r.length for r in rows) / size * 1.02 + 2


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = packed_documents(spark, folder).collect()
    assert check(rows, texts, 2048) <= sum(r.length for r in rows) / 2048 * 1.01 + 1


def test_every_letter_has_the_tokenizers_own_ids():
    own = Tokenizer.from_file(tokenizer_path())
    cache = id_cache(own)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    words = [w for c in letters for w in (c, c + ",", c + ".", f"a{c}.")]
    for word, wanted in zip(words, own.encode_batch(words, add_special_tokens=False), strict=True):
        assert cache[word] == np.array(wanted.ids, "<u4").tobytes(), word


def test_tokenizer_that_keeps_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack_documents(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), path, 64).collect()
    check(rows, enumerate(TEXTS), 64, path)


@pytest.mark.parametrize("scale", [1, 1000])
def test_plan_covers_the_histogram_near_the_lower_bound(scale):
    lengths = np.random.default_rng(1).lognormal(4, 1.2, 30_000).astype(int).clip(1, 256)
    counts = np.bincount(lengths, minlength=257) * scale
    plan = plan_sequences(counts)
    placed = np.zeros(257, int)
    for pattern, times in plan.items():
        assert sum(n * k for n, k in pattern) <= 256
        for n, k in pattern:
            placed[n] += k * times
    assert (placed == counts).all()
    assert sum(plan.values()) <= (counts @ np.arange(257)) / 256 * 1.003 + 1
