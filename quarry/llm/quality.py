"""Text quality scores from a linear model over n-gram indicators.

Naive Bayes support vectors: each n-gram that occurs in a text counts once,
scaled by how much likelier it is in good texts than in bad ones (the log-count
ratio), and a linear model with hinge loss is fitted on the scaled indicators
by dual coordinate descent.  A logistic curve, fitted on labelled texts that the
linear model has not seen, turns its margin into a score from 0 to 1.

The n-grams are three neighbouring bytes, hashed into a fixed number of slots,
and runs of one repeated word, which single characters cannot show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_hashes import WordHasher
from quarry.sources.tables import read_table

SLOTS = 1 << 16
RUNS = (1, 2, 4, 8)  # a word repeated at least so many times in a row


def text_features(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text, the distinct slots of its n-grams, ascending."""
    seen = np.zeros(SLOTS + len(RUNS), bool)
    for block in hasher.blocks(texts):
        d = block.data.astype(np.uint32)
        grams = (d[:-2] * np.uint32(0x9E3779B1) ^ d[1:-1] * np.uint32(0x85EBCA6B) ^ d[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)
        same = np.concatenate([[False], block.hash[1:] == block.hash[:-1]])
        for i in range(len(block.text_at) - 1):
            own = grams[block.text_at[i] : max(block.text_at[i + 1] - 2, block.text_at[i])]
            seen[own] = True
            repeats = same[block.word_at[i] + 1 : block.word_at[i + 1]]
            if repeats.any():
                changes = np.flatnonzero(np.diff(np.concatenate([[0], repeats, [0]])))
                longest = (changes[1::2] - changes[::2]).max()
                seen[SLOTS:] = [longest >= n for n in RUNS]
            slots = np.flatnonzero(seen)
            seen[slots] = False
            yield slots


@dataclass
class Model:
    """score = logistic(slope * margin + level); ``scale`` is the size of each n-gram's indicator."""

    weights: np.ndarray
    scale: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    level: float = 0.0

    def margin(self, slots: np.ndarray) -> float:
        size = np.sqrt(np.square(self.scale[slots]).sum())
        return float(self.weights[slots].sum() / max(size, 1e-9)) + self.bias

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.level, -30, 30))))


def fit(features: list[np.ndarray], good: np.ndarray, passes: int = 15, penalty: float = 1.0) -> Model:
    """The model for texts whose labels ``good`` are 1 or 0.

    A fifth of the texts is kept from the linear model and sets the logistic
    curve.  With labels of one kind only, every score is their share of good
    ones; without any, 0.5.
    """
    empty = np.zeros(SLOTS + len(RUNS))
    if len(set(good)) < 2 or min(np.bincount(good)) < 5:
        share = (sum(good) + 0.5) / (len(good) + 1)
        return Model(empty, empty, slope=0.0, level=float(np.log(share / (1 - share))))
    rng = np.random.default_rng(0)
    later = np.arange(len(good)) % 5 == 0
    counts = np.ones((2, len(empty)))
    for i in np.flatnonzero(~later):
        counts[good[i], features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    size = [max(float(np.sqrt(np.square(ratio[f]).sum())), 1e-9) for f in features]
    values = [ratio[f] / s for f, s in zip(features, size, strict=True)]
    sign = 2.0 * good - 1
    # both kinds weigh the same in all, however rare one is
    most = penalty * len(good) / (2.0 * np.bincount(good)[good])
    weights, bias, alpha = empty.copy(), 0.0, np.zeros(len(good))
    for _ in range(passes):
        for i in rng.permutation(np.flatnonzero(~later)):
            gap = sign[i] * (values[i] @ weights[features[i]] + bias) - 1
            new = min(max(alpha[i] - gap / 2, 0.0), most[i])  # a text's values and its bias term have length 1 each
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[features[i]] += step * values[i]
                bias += step
                alpha[i] = new
    model = Model(weights * ratio, ratio, bias)
    margins = np.array([model.margin(features[i]) for i in np.flatnonzero(later)])
    model.slope, model.level = fit_curve(margins, good[later])
    return model


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve, by Newton steps on smoothed labels."""
    ones = good.sum()
    target = np.where(good == 1, (ones + 1) / (ones + 2), 1 / (len(good) - ones + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
        at = at + np.clip(step, -2, 2)
    return max(float(at[0]), 1e-3), float(at[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 12_000) -> Model:
    """Fit on the texts that ``labels`` (doc_id, ``label`` 1 or 0) marks.

    At most ``most`` labelled rows are used, chosen by a hash of doc_id, so the
    model's cost does not grow with the corpus.  Null labels are left out.
    """
    chosen = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "_good").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            slots = [f.astype("<u4").tobytes() for f in text_features(batch.column(0), hasher)]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), batch.column(1), batch.column(2)], ["slots", "good", "doc_id"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_good", "doc_id")
    rows = texts.mapInArrow(features, "slots binary, good int, doc_id long").toArrow().to_pydict()
    rows = sorted(zip(rows["doc_id"], rows["good"], rows["slots"], strict=True))  # the order of fitting is fixed
    return fit([np.frombuffer(s, "<u4") for _, _, s in rows], np.array([g for _, g, _ in rows], int))


def score_texts(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: the score, from 0 to 1, of each text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, hasher = Model(**shared.value), WordHasher()
        for texts in batches:
            yield pd.Series([own.score(f) for f in text_features(pa.array(texts, pa.large_string()), hasher)], dtype="float64")

    return docs.withColumn(out, score(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """The quality score of every stored document, learned from the labels outside the held-out fifth.

    ``predicted`` is 1 for a score of at least ``least``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return score_texts(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
