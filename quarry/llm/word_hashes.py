"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of characters other than space and the five ASCII control
characters for tab and line breaks.  Every byte has a random 64-bit value; a
word's hash is their sum, each times a power of one odd number, which running
sums give for all words of a block at once.  Hashes are the same on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes of text handled at once; a longer text is a block of its own
BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"


@dataclass
class Words:
    """The words of the texts ``rows`` (a slice of the batch)."""

    rows: slice
    data: np.ndarray  # the texts' bytes, one after the other
    text_at: np.ndarray  # first byte of each text, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte behind each word
    hash: np.ndarray  # uint64
    word_at: np.ndarray  # first word of each text, and the end


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Splits string arrays into ``Words``, block by block."""

    def __init__(self, fold_case: bool = False):
        """``fold_case``: A-Z count as a-z."""
        self.values = np.random.default_rng(20_11).integers(0, 1 << 64, 256, np.uint64)
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.in_word = np.ones(256, bool)
        self.in_word[list(SPACES)] = False
        self.up = self.down = np.zeros(0, np.uint64)

    def blocks(self, texts: pa.Array) -> Iterator[Words]:
        """``texts`` in blocks of neighbouring rows; a null counts as an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK, "right")) - 1)
            yield self.split(slice(row, last), data[at[row] : at[last]], at[row : last + 1] - at[row])
            row = last

    def split(self, rows: slice, data: np.ndarray, text_at: np.ndarray) -> Words:
        n = len(data)
        if n >= len(self.up):
            self.up, self.down = powers(BASE, n + 1), powers(pow(BASE, -1, 1 << 64), n + 1)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.in_word[data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        # a text's first and last characters border on other texts, not on their words
        full = text_at[:-1][text_at[:-1] < text_at[1:]]
        starts[full] = inside[1:-1][full]
        ends[full[1:] - 1] = inside[1:-1][full[1:] - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=sums[1:])
        return Words(rows, data, text_at, start, end, mix((sums[end] - sums[start]) * self.down[start]), np.searchsorted(start, text_at))


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words, from runs of half that length.

    The last ``size - 1`` words start no run.  Runs may span texts; the caller
    leaves those out.
    """
    if size == 1:
        return h
    half = window_hashes(h, size // 2)
    step = size // 2
    out = half[: max(len(half) - step, 0)] * np.uint64(BASE) + half[step:] * np.uint64(0xA0761D6478BD642F)
    if size % 2:
        out = out[: max(len(h) - size + 1, 0)] * np.uint64(BASE) + h[size - 1 :]
    return mix(out)
