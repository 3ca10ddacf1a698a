"""Groups of documents whose sets of word shingles nearly agree.

1. Min-max hashing: each hash function's smallest and largest value over a
   document's shingles both enter its signature, so half as many functions are
   evaluated.  Signatures are cut into bands; documents that agree in a band are
   candidates.  Documents with equal sets are one from here on.
2. Documents joined by candidates form clusters.  Each document's shingles go
   to its cluster once.  A cluster too large for one task is taken apart into the
   documents of each band again where that leaves less to compare, as it does if
   it is a long chain of barely similar texts.  What is still too large is cut
   into blocks, and every pair of blocks is compared in a task of its own.
3. Inside a task, full sets decide each link.  Shingles that no other document
   of the task has bound how similar a document can be to any other, which rules
   out most comparisons; only links that join separate groups are returned.
4. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.llm.components import connected_components
from quarry.llm.word_hashes import WordHasher, mix, window_hashes
from quarry.operators.layout import checkpoint_table
from quarry.sources.tables import read_table

BANDS, ROWS = 32, 4  # a pair at similarity 0.8 shares no band once in 20 million
TASK_SHINGLES = 4_000_000  # shingles compared in one task, or in each half of a pair of blocks


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashes of ``words`` neighbouring words, A-Z folded; a
    text of fewer words has one for all of them, an empty text none."""
    for block in WordHasher(fold_case=True).blocks(texts):
        for i in range(len(block.word_at) - 1):
            own = block.hash[block.word_at[i] : block.word_at[i + 1]]
            size = min(words, len(own))
            yield np.unique(window_hashes(own, size) + np.uint64(size)) if size else own


def signatures(words: int):
    """Map (doc_id, text) to set size, a 128-bit name of the set, and band values."""
    rng = np.random.default_rng(7)
    functions = BANDS * ROWS // 2
    factor = rng.integers(0, 1 << 31, functions, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, functions, np.uint32)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            values = np.zeros((2 * functions, len(some)), np.uint64)
            sums = np.zeros((2, len(sets)), np.uint64)
            for first in range(0, len(some), 256):  # few enough for the processor's cache
                part = some[first : first + 256]
                h = np.concatenate([sets[i] for i in part])
                starts = np.cumsum(sizes[part]) - sizes[part]
                sums[0, part], sums[1, part] = np.add.reduceat(h, starts), np.add.reduceat(mix(h ^ np.uint64(5)), starts)
                short = (h >> np.uint64(32)).astype(np.uint32)
                for k in range(functions):
                    v = short * factor[k] + shift[k]
                    values[2 * k, first : first + len(part)] = np.minimum.reduceat(v, starts)
                    values[2 * k + 1, first : first + len(part)] = np.maximum.reduceat(v, starts)
            bands = np.zeros((len(some), BANDS), np.uint64)
            for b in range(BANDS):
                for row in values[b * ROWS : (b + 1) * ROWS]:
                    bands[:, b] = mix(bands[:, b] * np.uint64(31) + row + np.uint64(b))
            ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"]
            )

    return mapped


def link_sets(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all documents whose sets are similar enough, directly or through others.

    Documents a and b are linked if 100 * |a and b| >= percent * |a or b|.
    """
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[shingle] > 1
    common = np.bincount(owner[shared], minlength=len(sets))  # shingles that another document has too
    order = np.argsort(shingle[shared], kind="stable")
    holders = owner[shared][order]
    ends = np.cumsum(np.where(count > 1, count, 0))
    at = np.concatenate([[0], np.cumsum(size)])
    group, links = np.arange(len(sets)), []
    # those with the largest share of common shingles first: they join most others
    for i in np.lexsort((docs, -common / size)):
        most = np.minimum(common, common[i])
        possible = (group != group[i]) & (100 * most >= percent * (size + size[i] - most))
        if not possible.any():
            continue
        own = shingle[at[i] : at[i + 1]]
        own = own[count[own] > 1]
        met = np.bincount(np.concatenate([holders[ends[s] - count[s] : ends[s]] for s in own]), minlength=len(sets))
        for j in np.flatnonzero(possible & (100 * met >= percent * (size + size[i] - met))):
            if group[j] != group[i]:
                links.append((int(docs[i]), int(docs[j])))
                group[group == group[j]] = group[i]
    return links


def comparison_groups(members: DataFrame) -> DataFrame:
    """Which documents to compare with each other: (node, n, group, volume), from the
    (node, component, n, bands) of all that have candidates.

    A group is a whole component, or the documents of one band where the component
    is too large for one task and its bands together leave fewer pairs of shingles.
    """
    c = F.col
    volume = lambda rows: rows.join(rows.groupBy("group").agg(F.sum("n").alias("volume")), "group")
    whole = checkpoint_table(volume(members.withColumnRenamed("component", "group")))
    large = whole.filter(c("volume") > TASK_SHINGLES).select("node", "n", c("group").alias("component"), c("volume").alias("all"), F.explode("bands").alias("group"))
    banded = volume(large)
    pairs = F.sum(c("n") * c("volume").cast("double"))
    apart = banded.groupBy("component").agg(pairs.alias("pairs"), F.max("all").cast("double").alias("all")).filter("pairs < all * all").select("component")
    columns = ["node", "n", "group", "volume"]
    alone = c("volume") == c("n")
    return (
        whole.join(apart.withColumnRenamed("component", "group"), "group", "left_anti")
        .select(columns)
        .unionByName(banded.join(apart, "component", "left_semi").filter(~alone).select(columns))
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that share at least ``percent`` of their shingles, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether it is that document), one row per input row.  Texts without
    words, null ones included, are linked with nothing.  Different texts under one
    doc_id each get their own group; give rows numbers of their own to choose
    among them.  Rows without a doc_id are linked with nothing, have no component
    and are kept.  Other columns are ignored.
    """
    c = F.col
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    known = checkpoint_table(texts.mapInArrow(signatures(words), schema))
    named = known.filter("doc_id is not null and n_shingles > 0")
    first = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n"))
    first = checkpoint_table(first)

    in_band = Window.partitionBy("band").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    banded = first.select("first", F.explode("bands").alias("band")).withColumn("b", F.first("first").over(in_band))
    clusters = connected_components(banded.select(c("first").alias("a"), "b"))

    members = comparison_groups(clusters.join(first.select(c("first").alias("node"), "n", "bands"), "node"))
    total = members.agg(F.sum("n")).first()[0] or 0
    members = members.withColumn("blocks", F.ceil(c("volume") / TASK_SHINGLES))
    # small groups share tasks; a large one has a task for each pair of its blocks
    own = F.pmod(F.xxhash64("node"), "blocks")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), c("blocks") - 1))).select(
        c("node").alias("doc_id"),
        F.when(c("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(total // TASK_SHINGLES * 2 + 12))).otherwise(-1 - c("group")).alias("task"),
        F.least(own, "other").alias("left"),
        F.greatest(own, "other").alias("right"),
    )

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets, *batch.columns[2:]], ["doc_id", "shingles", *batch.schema.names[2:]])

    def linked(table: pa.Table) -> pa.Table:
        table = table.filter(pa.compute.greater(pa.compute.binary_length(table["shingles"]), 0))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        links = link_sets(table["doc_id"].to_numpy(), sets, percent) if sets else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    sets = texts.join(members, "doc_id").mapInArrow(with_sets, "doc_id long, shingles binary, task long, left long, right long")
    groups = connected_components(sets.groupBy("task", "left", "right").applyInArrow(linked, "a long, b long"))

    found = first.select("set_a", "set_b", "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return known.join(found, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(c("doc_id").isNotNull(), F.when(c("n_shingles") > 0, component).otherwise(c("doc_id"))).alias("component_id"),
    ).withColumn("kept", F.coalesce(c("doc_id") == c("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every stored document, by shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
