"""Removal of passages that already stand in an earlier document.

A passage is a window of ``size`` neighbouring words.  Most windows of a corpus
occur once, so they are not compared at full length: windows of about half the
length are compared first, and only where these repeat across documents are
windows of twice the length formed and compared, level by level, up to the
full length.  The first level needs even fewer: of the short windows inside each
window of the next length, only the one with the smallest hash is compared, and
equal windows agree on it.

Between levels only (hash, doc_id) pairs move, one per document and hash.  The
texts are shuffled by doc_id once; every level reads that same exchange.

A window that very many documents share would bring all of them to one task.
Each task therefore remembers windows that it has sent before: once these settle
what becomes of a later pair, that pair is spread by its document instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.word_hashes import WordHasher, Words, window_hashes
from quarry.sources.tables import read_table

SHORTEST = 6  # windows of fewer words repeat by chance and would filter little


def level_lengths(size: int) -> list[int]:
    """Window lengths from the first level to ``size``, each at most twice the one before."""
    out = [size]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def smallest_of(h: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` neighbouring values."""
    out, width = h, 1
    while width < count:
        step = min(width, count - width)
        out = np.minimum(out[: len(out) - step], out[step:])
        width += step
    return out


def inside(block: Words, length: int) -> np.ndarray:
    """Whether the window of ``length`` words from each word on stays in its text."""
    ends = np.repeat(block.word_at[1:], np.diff(block.word_at))
    return (np.arange(len(ends)) + length <= ends)[: max(len(ends) - length + 1, 0)]


PAIRS = "doc_id long, hash long, settled long"


class SentPairs:
    """Pairs that one task has sent to be compared, in a table of fixed size.

    A later pair with the same hash is settled without being compared: with
    ``smaller``, if a smaller doc_id was sent; else, if two different ones were,
    which thus find each other.  A pair pushed out of the table settles nothing.
    """

    def __init__(self, smaller: bool, slots: int = 1 << 20):
        self.smaller, self.slots = smaller, np.uint64(slots)
        self.hash = np.arange(1, slots + 1, dtype=np.uint64)  # none of these belongs in its slot
        self.doc, self.two = np.zeros(slots, np.int64), np.zeros(slots, bool)

    def batch(self, docs: np.ndarray, h: np.ndarray) -> pa.RecordBatch:
        """The pairs with ``settled``: the doc_id where nothing needs comparing, else null."""
        slot = (h % self.slots).astype(np.int64)
        same = self.hash[slot] == h
        settled = same & (self.doc[slot] < docs if self.smaller else self.two[slot])
        new = ~settled
        at = slot[new]
        self.two[at] = (same & (self.doc[slot] != docs))[new]
        self.hash[at], self.doc[at] = h[new], docs[new]
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(h.view(np.int64)), pa.array(docs, pa.int64(), mask=new)], ["doc_id", "hash", "settled"])


def anchors(size: int, longer: int) -> Callable:
    """Map (doc_id, text) to the hashes of the short windows to compare first."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sent = WordHasher(), SentPairs(smaller=size == longer)
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for block in hasher.blocks(batch.column(1)):
                least = smallest_of(window_hashes(block.hash, size), longer - size + 1)
                valid = np.flatnonzero(inside(block, longer))
                text = np.repeat(np.arange(len(block.word_at) - 1), np.diff(block.word_at))[valid]
                least = least[valid]
                new = np.ones(len(valid), bool)
                new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                yield sent.batch(docs[block.rows][text[new]], least[new])

    return pairs


def extended(sizes: list[int], level: int) -> Callable:
    """Map (doc_id, text, found) to the hashes of the longer windows whose shorter parts were ``found``."""
    size, shorter = sizes[level], sizes[level - 1]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = SentPairs(smaller=size == sizes[-1])
        for batch in batches:
            out = []
            for row, h, found in windows_and_found(batch, shorter, size):
                if level == 1:
                    held = np.isin(smallest_of(h[0], size - shorter + 1), found)
                else:
                    part = np.isin(h[0], found)
                    held = part[: len(h[1])] & part[size - shorter :]
                out.append((row, np.unique(h[1][held])))
            rows = np.repeat([r for r, _ in out], [len(h) for _, h in out]).astype(np.int64)
            docs = batch.column(0).take(pa.array(rows)).to_numpy(zero_copy_only=False).astype(np.int64)
            yield sent.batch(docs, np.concatenate([np.zeros(0, np.uint64), *(h for _, h in out)]))

    return pairs


def windows_and_found(batch: pa.RecordBatch, *sizes: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For each row of (doc_id, text, found) that found something: its number, its
    text's window hashes of each size, and the hashes found."""
    lists = batch.column(2)
    with_some = np.flatnonzero(pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    lists = lists.take(pa.array(with_some))
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    found = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    for block in WordHasher().blocks(batch.column(1).take(pa.array(with_some))):
        for i, row in enumerate(range(block.rows.start, block.rows.stop)):
            own = block.hash[block.word_at[i] : block.word_at[i + 1]]
            yield int(with_some[row]), [window_hashes(own, n) for n in sizes], found[ends[row - 1] if row else 0 : ends[row]]


def without_found(size: int) -> Callable:
    """Map (doc_id, text, found) to the text without the words that windows found cover."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = {}
            for row, (h,), found in windows_and_found(batch, size):
                edges = np.zeros(len(h) + size, np.int64)
                starts = np.flatnonzero(np.isin(h, found))
                edges[starts] += 1
                edges[starts + size] -= 1
                covered[row] = np.cumsum(edges)[:-1] > 0
            n_words, n_removed, texts = [], [], []
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                n_words.append(len(words))
                gone = covered.get(row)
                n_removed.append(0 if gone is None else int(gone.sum()))
                texts.append(b" ".join(words if gone is None else [words[i] for i in np.flatnonzero(~gone)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return kept


def remove_repeated(docs: DataFrame, size: int = 13) -> DataFrame:
    """Drop every word that lies in a window of ``size`` words which also starts
    in a document with a smaller doc_id.

    Windows are judged on the texts as given, not on what is left of them.
    Returns doc_id, n_words, n_removed and kept (the other words joined by one
    space), one row per input row.  A null text has no words.  Rows without a
    doc_id are kept whole and compared with nothing; rows that share a doc_id
    count as one document.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    sizes = level_lengths(size)
    by_doc = Window.partitionBy("hash", "settled").orderBy("doc_id")
    one_level = len(sizes) == 1
    pairs = texts.filter("doc_id is not null").mapInArrow(anchors(size if one_level else sizes[0], size if one_level else sizes[1]), PAIRS)
    for level in range(1, len(sizes)):
        elsewhere = [F.coalesce(f("doc_id").over(by_doc) != F.col("doc_id"), F.lit(False)) for f in (F.lag, F.lead)]
        repeated = pairs.withColumn("_elsewhere", elsewhere[0] | elsewhere[1]).filter("_elsewhere or settled is not null")
        # in a fixed order, so that a task that runs again settles the same pairs
        pairs = with_hashes(texts, repeated).sortWithinPartitions("doc_id").mapInArrow(extended(sizes, level), PAIRS)
    first = F.first("doc_id").over(by_doc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    repeated = pairs.withColumn("_first", first).filter("_first < doc_id or settled is not null")
    return with_hashes(texts, repeated).mapInArrow(without_found(size), "doc_id long, n_words long, n_removed long, kept string")


def with_hashes(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every text with the hashes that ``pairs`` lists for its document, or null."""
    found = pairs.groupBy("doc_id").agg(F.collect_list("hash").alias("found"))
    # a left join leaves the texts' side the same each time, so its exchange is reused
    return texts.join(found, "doc_id", "left")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document after removal of 13-word passages of earlier documents."""
    kept = remove_repeated(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
