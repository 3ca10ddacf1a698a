"""Tokens per document for a sentencepiece BPE model, without encoding repeats.

No piece of such a model joins a character to a space behind it, so a text's
token count is the sum over its pre-tokens: each word with the spaces in front
of it.  Counting therefore needs the length of each distinct pre-token once:

* tier one: the most frequent pre-tokens of the whole table, counted map-side,
  are encoded on the driver and broadcast as a small table of lengths;
* tier two: every other pre-token is encoded where it is met, and its length is
  kept in the worker's own bounded cache.

Text never moves between executors; only each task's bounded summary of its
most frequent pre-tokens does.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_cache import CACHED_LENGTH, WordCache
from quarry.sources.tables import read_table

SPACE = "▁"  # the model writes a space this way, and reads it as one


def pre_tokens(text: str) -> list[str]:
    """The text's words, each with all spaces but one in front of it.

    The model puts a space before every text, so each pre-token starts with at
    least one; the encoder adds that one again.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [m[1:] for m in re.findall(r" +[^ ]*", " " + text)]
    return text.split(" ") if text else []


def length_cache(model: bytes, frequent: dict[str, int]) -> WordCache:
    """Token count by pre-token."""
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    # the bare dummy space is itself a token; an empty input would give none
    return WordCache(lambda word: len(encode(word)) if word else 1, frequent)


def frequent_pre_tokens(docs: DataFrame, text: str, size: int, per_task: int = 4096) -> list[str]:
    """The ``size`` most frequent pre-tokens of all texts.

    Each task counts all its text and hands on its ``per_task`` largest counts,
    so what is merged grows with the number of tasks, not with the text.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(w for w in pre_tokens(value.as_py() or "") if len(w) <= CACHED_LENGTH)
                if len(counts) > 64 * per_task:
                    counts = Counter(dict(counts.most_common(32 * per_task)))
        top = counts.most_common(per_task)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    merged = docs.select(F.col(text)).mapInArrow(summaries, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.coalesce(1).collect()]  # merged in a task: the driver gets ``size`` rows, not that many per partition


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", out: str = "n_tokens", frequent: int = 32_768) -> DataFrame:
    """Add ``out``: how many tokens the sentencepiece model at ``model_path`` makes of ``text``.

    The count is that of the library's plain ``encode``: no begin or end token,
    no truncation, and names of control tokens inside a text count as ordinary
    text.  A null or empty text has 0 tokens.  Every other column stays as it is.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    lengths = length_cache(model, {})
    shared = docs.sparkSession.sparkContext.broadcast(
        {"model": model, "frequent": {w: lengths[w] for w in frequent_pre_tokens(docs, text, frequent)}}
    )

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # a worker keeps its copy of the broadcast, and with it the cache, from task to task
        own = shared.value
        if "cache" not in own:
            own["cache"] = length_cache(own["model"], own["frequent"])
        length = own["cache"].__getitem__
        for texts in batches:
            yield pd.Series([sum(map(length, pre_tokens(t))) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(out, tokens(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizers`` is the folder of the model file; by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, model).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
