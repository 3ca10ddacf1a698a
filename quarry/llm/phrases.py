"""Phrases whose words stand together far more often than chance would have it.

Every word of a text starts a suffix of up to four words that ends where its
piece of text does.  Suffixes go to tasks by their leading words, so all
that start alike meet in one task.  There a three-way quicksort over several keys
splits them at a pivot's word: those that share it form a partition whose size
is the number of times the phrase so far occurs, and it is split again by the next
word.  A partition smaller than the least count is abandoned at once, as no
phrase in it can be frequent.

Leading words that start a large share of all suffixes would fill a task.  A
small sample names them, and suffixes that start with them are dealt by one more
word.  What then no task sees as a whole, the leading words themselves, is
counted where the texts are read.  So the sample only settles who counts what,
and every count is exact.

Words travel as 64-bit hashes; only the phrases of the result are looked up in
the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.word_hashes import WordHasher, mix
from quarry.sources.tables import checkpoint_table, read_table

LONGEST = 4  # words of a phrase
LEAST = 30  # times a phrase must occur
CROWD = 200  # leading words are dealt by one more word if they start more than 1 in CROWD suffixes of a sample
SAMPLE = 2_000  # texts in the sample
TASK_SUFFIXES = 1_000_000  # about as many in one group
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = np.uint64(0)  # stands behind the last word of a piece


def splitter() -> WordHasher:
    hasher = WordHasher(fold_case=True)
    hasher.in_word[list(PIECE_ENDS)] = False
    return hasher


def suffixes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of suffixes, one row of ``LONGEST`` words each, and the text that each is from."""
    ends = np.isin(np.arange(256), list(PIECE_ENDS))
    for block in splitter().blocks(texts):
        n = len(block.hash)
        piece = np.concatenate([[0], np.cumsum(ends[block.data])])[block.start]
        text = np.repeat(np.arange(len(block.word_at) - 1), np.diff(block.word_at))
        out = np.full((n, LONGEST), END)
        out[:, 0] = np.maximum(block.hash, np.uint64(1))
        for k in range(1, min(LONGEST, n)):
            together = (piece[k:] == piece[:-k]) & (text[k:] == text[:-k])
            out[:-k, k][together] = out[k:, 0][together]
        yield out, text + block.rows.start


def frequent_starts(words: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, int]]:
    """(leading words, count) of all that start at least ``least`` of the suffixes ``words``."""
    parts = [(np.arange(len(words)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if len(pointers) < least:
            continue
        key = words[pointers, depth]
        pivot = key[len(key) // 2]
        same = pointers[key == pivot]
        parts += [(pointers[key < pivot], depth), (pointers[key > pivot], depth)]
        if len(same) >= least:
            yield words[same[0], : depth + 1], len(same)
            if depth + 1 < words.shape[1] and pivot != END:
                parts.append((same, depth + 1))


def starts(words: np.ndarray) -> Iterator[np.ndarray]:
    """For 1, 2, ... leading words: one hash of them for each suffix."""
    h = np.zeros(len(words), np.uint64)
    for k in range(words.shape[1]):
        h = mix(h * np.uint64(31) + words[:, k] + np.uint64(k))
        yield h


def crowded_starts(texts: DataFrame, n_texts: int) -> list[np.ndarray]:
    """Leading words that start an outsized share of a sample's suffixes, as one array for each number of words.

    The sample is one task's work, and at most ``CROWD`` starts of each length can have such a share.
    """

    def crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [np.zeros((0, LONGEST), np.uint64)]
        for batch in batches:
            blocks += [words[:: len(words) // 20_000 + 1] for words, _ in suffixes(batch.column(0))]
        words = np.concatenate(blocks)
        found = [w.view(np.int64) for w, _ in frequent_starts(words, len(words) / CROWD + 1)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["words"])

    sample = texts.select("text").sample(min(1.0, SAMPLE / max(n_texts, 1)), seed=1).coalesce(1)
    found = [r.words for r in sample.mapInArrow(crowded, "words array<long>").collect()]
    return [np.array([w for w in found if len(w) == k], np.int64).reshape(-1, k).view(np.uint64) for k in range(1, LONGEST + 1)]


def deal_suffixes(words: np.ndarray, crowded: list[np.ndarray], groups: int) -> tuple[np.ndarray, list[tuple[np.ndarray, int]]]:
    """The group that counts each suffix, and the counts of the ``crowded`` leading words.

    A suffix goes by its fewest leading words that are not crowded; one without such words has no group (-1).
    """
    group, left, counted = np.full(len(words), -1), np.arange(len(words)), []
    for known, h in zip(crowded, starts(words), strict=True):
        names = list(starts(known))[-1]
        order = np.argsort(names)
        at = np.searchsorted(names[order], h[left]).clip(max=max(len(names) - 1, 0))
        match = names[order][at] == h[left] if len(names) else np.zeros(len(left), bool)
        group[left[~match]] = h[left[~match]] % np.uint64(groups)
        start, n = np.unique(order[at[match]] if len(names) else at[match], return_counts=True)
        counted += zip(known[start], n.tolist(), strict=True)
        left = left[match]
        left = left[words[left, known.shape[1] - 1] != END]
    return group, counted


def count_starts(texts: DataFrame, least: int) -> DataFrame:
    """(lang, words, n): how often all runs of up to ``LONGEST`` words occur that occur ``least`` times, in ``texts`` (lang, text).

    ``words`` holds hashes; the empty run counts all words of the language.
    """
    n_texts, size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    crowded = crowded_starts(texts, n_texts)
    counted_before = {tuple(w) for known in crowded for w in known.tolist()}
    groups = (size or 0) // 6 // TASK_SUFFIXES + 1
    number_lists = pa.list_(pa.int64())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for words, text in suffixes(batch.column(1)):
                out = []
                for i in np.unique(code[text]):
                    own = words[code[text] == i]
                    group, counted = deal_suffixes(own, crowded, groups)
                    out += [(names[i], 0, None, w.view(np.int64), n) for w, n in [(own[0, :0], len(own)), *counted] if END not in w]
                    order = np.argsort(group, kind="stable")
                    edges = np.searchsorted(group[order], np.arange(groups + 1))
                    for g in np.flatnonzero(np.diff(edges)):
                        out.append((names[i], int(g), own[order[edges[g] : edges[g + 1]]].tobytes(), None, None))
                types = [pa.string(), pa.int32(), pa.binary(), number_lists, pa.int64()]
                columns = list(zip(*out, strict=True)) or [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types, strict=True)], ["lang", "group", "suffixes", "words", "n"])

    def count(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_valid(table["words"])).select(["lang", "words", "n"])
        packed = table["suffixes"].drop_null()
        words = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(s.as_buffer(), np.uint64) for s in packed)]).reshape(-1, LONGEST)
        found = [(w.view(np.int64), n) for w, n in frequent_starts(words, least) if w[-1] != END and tuple(w.tolist()) not in counted_before]
        columns = list(zip(*found, strict=True)) or [[], []]
        lang = pa.array([table["lang"][0].as_py()] * len(found), known["lang"].type)
        return pa.concat_tables([known, pa.table([lang, pa.array(columns[0], known["words"].type), pa.array(columns[1], pa.int64())], schema=known.schema)])

    dealt = texts.select("lang", "text").mapInArrow(deal, "lang string, group int, suffixes binary, words array<long>, n long")
    parts = dealt.groupBy("lang", "group").applyInArrow(count, "lang string, words array<long>, n long")
    return parts.groupBy("lang", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.size("words") == 0))


def spell(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with their ``words`` (hashes) as one text, ``phrase``.

    Their words are few and go to every task, which looks for them in ``texts``.
    """
    rows = phrases.select(F.explode("words").alias("word")).distinct().toArrow()
    wanted = np.sort(rows["word"].to_numpy().view(np.uint64))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = wanted
        for batch in batches:
            found = {}
            for block in splitter().blocks(batch.column(0)):
                h, first = np.unique(np.maximum(block.hash, np.uint64(1)), return_index=True)
                here = np.isin(h, missing)
                found |= {int(x): block.data[block.start[i] : block.end[i]].tobytes().lower().decode() for x, i in zip(h[here].view(np.int64), first[here], strict=True)}
                missing = missing[~np.isin(missing, h)]
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["word", "spelt"])

    words = texts.select("text").mapInArrow(look, "word long, spelt string").groupBy("word").agg(F.min("spelt").alias("spelt"))
    places = phrases.select("lang", "words", F.posexplode("words").alias("at", "word")).join(words, "word")
    spelt = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "spelt"))), lambda x: x["spelt"]), " ")
    return phrases.join(places.groupBy("lang", "words").agg(spelt.alias("phrase")), ["lang", "words"])


def find_phrases(docs: DataFrame, least: int = LEAST, covered: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to four words of each language.

    A-Z are lower-cased.  Texts are cut into pieces at ``.,;:!?`` and line
    breaks, and pieces into words at spaces and tabs.  A phrase that occurs a
    times in pieces, at least ``least``, scores floor(2,000,000 * a / (l + r)) for each cut
    into a first part that occurs l times and a rest that occurs r times; its lowest
    score counts.  A phrase is left out if a longer one holds it and
    occurs at least ``covered`` percent as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score, ties by larger a, then by phrase.  A null lang counts as ``und``
    and a null text as empty; other columns are ignored, and repeated rows count each.
    """
    c = F.col
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = checkpoint_table(count_starts(texts, least))
    phrases = counts.filter(F.size("words") > 1).withColumnRenamed("n", "a")

    part = lambda name, words: counts.select("lang", c("words").alias(words), c("n").alias(name))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), c("k")), "rest": F.slice("words", c("k") + 1, F.size("words"))})
    cuts = cuts.join(part("l", "first"), ["lang", "first"]).join(part("r", "rest"), ["lang", "rest"])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as bigint)")  # exact beyond 64 bits
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = [F.slice("words", F.lit(i + 1), F.lit(k)) for k in range(2, LONGEST) for i in range(LONGEST - k + 1)]
    inside = phrases.select("lang", "a", F.size("words").alias("size"), F.explode(F.array_distinct(F.array(*inner))).alias("words"))
    inside = inside.filter((F.size("words") > 1) & (F.size("words") < c("size"))).groupBy("lang", "words").agg(F.max("a").alias("longer"))
    scored = scored.join(inside, ["lang", "words"], "left").filter(F.coalesce(100 * c("longer") < covered * c("a"), F.lit(True)))

    strongest = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = checkpoint_table(scored.withColumn("rank", F.rank().over(strongest)).filter(c("rank") <= most))
    rank = F.row_number().over(strongest.orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    total = counts.filter(F.size("words") == 0).select("lang", "n")
    named = spell(texts, best).withColumn("rank", rank).filter(c("rank") <= most).join(total, "lang")
    return named.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the stored documents."""
    return find_phrases(read_table(spark, folder, "documents"))
