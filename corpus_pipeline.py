"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``docs`` has the columns of the ``documents`` table and ``folder`` holds the
other tables, and returns the documents it keeps; the last returns the packed
token pieces instead.  ``run`` applies them to the stored documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import find_contamination
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import find_personal_data, redact
from quarry.llm.quality import held_out, score_texts, train
from quarry.operators.layout import checkpoint_table
from quarry.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.3) -> DataFrame:
    """Drop documents whose quality score is below ``least``."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return score_texts(docs, train(docs, labels), out="_quality").filter(F.col("_quality") >= least).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep one row.

    Rows are told apart by a number of their own, so different texts under one
    doc_id are judged separately and of identical rows one stays.  Texts without
    words have no duplicates and all stay.
    """
    # numbers stay as they are only in a stored table
    numbered = checkpoint_table(docs.withColumn("_row", F.monotonically_increasing_id()))
    texts = numbered.select(F.col("_row").alias("doc_id"), "text")
    others = near_duplicates(texts).filter("not kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(others, "_row", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind; n_chars follows the new text."""
    masked = find_personal_data(docs, out="_spans").withColumn("text", redact("text", "_spans")).drop("_spans")
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("contamination", drop_benchmark_documents),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents.  Each stage's result is checkpointed
    before the next reads it, so a lost executor never repeats an earlier stage."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint_table(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
