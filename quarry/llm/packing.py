"""Documents packed into as few fixed-length token sequences as possible.

Documents are cut into pieces of at most the sequence length.  Only the
histogram of piece lengths decides how they are packed: a pattern says how many
pieces of each length share a sequence, and the configuration linear program
asks for the least number of sequences that covers the histogram.

Multiplicative weights solve it.  Each length has a price; a knapsack dynamic
program finds the pattern worth most at these prices; using that pattern lowers
the prices of the lengths in it.  The pattern counts are rounded to whole
sequences as far as the pieces last, the pieces left over go through the same
steps again, and the last few are placed by best fit.

The histogram has one number per length, so the plan is small at any data size.
Pieces are numbered within their length across all tasks, and each finds its
place from its number alone: no sequence is gathered anywhere.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quarry.llm.word_cache import WordCache
from quarry.operators.layout import checkpoint_table
from quarry.sources.tables import read_table

STEEP = 1.0  # how fast a length's price falls as its cover runs ahead
Pattern = tuple[tuple[int, int], ...]  # (length, how many of it), longest first


def best_patterns(prices: np.ndarray, several: int) -> list[Pattern]:
    """Knapsack by dynamic programming: what to put in a sequence at these prices.

    ``prices[l - 1]`` is the worth of length l, minus infinity for a length that
    does not occur.  One table answers for every room, so besides the best
    pattern it gives the best ones that hold a given length; the ``several``
    of these that are worth most are returned.
    """
    size = len(prices)
    worth, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        options = prices[:room] + worth[room - 1 :: -1][:room]
        k = options.argmax()
        if options[k] > worth[room - 1]:
            worth[room], last[room] = options[k], k + 1
        else:
            worth[room] = worth[room - 1]
    holding = prices + worth[size - 1 :: -1]
    found = []
    for k in np.argsort(-holding)[:several]:
        if np.isinf(holding[k]):
            break
        chosen, room = Counter([int(k) + 1]), size - int(k) - 1
        while room:
            chosen[int(last[room])] += 1
            room -= int(last[room]) or 1
        del chosen[0]
        found.append(tuple(sorted(chosen.items(), reverse=True)))
    return found


def solve_patterns(counts: np.ndarray, rounds: int, several: int) -> dict[Pattern, float]:
    """Fractional use of each pattern, by multiplicative weights.

    ``counts[l]`` pieces have length l.  All uses together have the volume of
    all pieces.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    covered = np.zeros(size + 1)
    amount = float(counts @ np.arange(size + 1)) / size / rounds
    used: dict[Pattern, float] = defaultdict(float)
    prices = np.full(size, -np.inf)
    for step in range(rounds):
        # worth by length, lowered as the share covered runs ahead of the others
        ahead = covered[lengths] / counts[lengths] - step / rounds
        prices[lengths - 1] = lengths * np.exp(-STEEP * ahead)
        patterns = best_patterns(prices, several)
        for pattern in patterns:
            used[pattern] += amount / len(patterns)
            for n, k in pattern:
                covered[n] += k * amount / len(patterns)
    return used


def best_fit(left: np.ndarray) -> Counter[Pattern]:
    """The last pieces, longest first, each into the fullest sequence that has room."""
    size = len(left) - 1
    by_room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    for length in map(int, np.flatnonzero(left)[::-1]):
        for _ in range(int(left[length])):
            room = next((r for r in range(length, size + 1) if by_room[r]), size)
            held = by_room[room].pop() if by_room[room] else []
            held.append(length)
            by_room[room - length].append(held)
    return Counter(tuple(sorted(Counter(held).items(), reverse=True)) for row in by_room for held in row)


def plan_sequences(counts: np.ndarray, rounds: int = 50, several: int = 64, few: int = 5_000) -> Counter[Pattern]:
    """How often to use each pattern so that every piece of the histogram has a place."""
    left, plan = counts.astype(np.int64).copy(), Counter()
    full = len(counts) - 1
    if left[full]:
        plan[((full, 1),)] = int(left[full])
        left[full] = 0
    while left.sum() > few:
        before = left.sum()
        for pattern, amount in solve_patterns(left, rounds, several).items():
            times = min(math.ceil(amount), *(int(left[n]) // k for n, k in pattern))
            if times > 0:
                plan[pattern] += times
                for n, k in pattern:
                    left[n] -= times * k
        if left.sum() == before:
            break
    return plan + best_fit(left)


def places(plan: Counter[Pattern]) -> pd.DataFrame:
    """For each length, runs of piece numbers and where the run's pieces lie.

    Piece ``first + i`` of a run is in sequence ``sequence + i // each``, at
    ``offset + i % each * length``.
    """
    runs, taken, sequence = [], Counter(), 0
    for pattern, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length, each in pattern:
            runs.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def encodes_by_word(settings: dict) -> bool:
    """Whether the tokenizer folds case, drops white space and splits wherever letters border on other characters."""
    steps = lambda part, name: (settings.get(part) or {}).get(name) or [{}]
    split = steps("pre_tokenizer", "pretokenizers")[0]
    return (
        [s.get("type") for s in steps("normalizer", "normalizers")] == ["NFC", "Replace", "Lowercase"]
        and (split.get("behavior"), split.get("invert")) == ("Removed", True)
        and split["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    )


def id_cache(tokenizer: Tokenizer) -> WordCache:
    """Token ids by word, as little-endian 32-bit numbers, for a tokenizer that ``encodes_by_word``.

    A mark behind a plain word is encoded by itself, and plain words go straight
    to the vocabulary's merge rules, past the steps that would not change them.
    Only words of Latin letters up to U+00FF count as plain: some others fall
    into a letter and an accent, and that accent joins the mark.
    """
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    letters = {i: to_bytes(chr(i))[0][0] for i in range(256) if chr(i).isalpha()}

    def ids(word: str) -> bytes:
        plain = max(word, default="") <= "ÿ"
        if plain and word.isalpha():
            found = [t.id for t in tokenizer.model.tokenize(word.lower().translate(letters))]
        elif plain and word[-1:] in (",", ".") and word[:-1].isalpha():
            return cache[word[:-1]] + cache[word[-1]]
        else:
            found = tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", found).tobytes()

    cache = WordCache(ids)
    return cache


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """Token ids of every document, an end id 0 behind them, cut into pieces of ``size``.

    Returns doc_id, piece, start, length, ids_crc32, and the task and the
    number, within it, of the piece among those of its length.

    With a tokenizer that never joins characters over white space each distinct
    word is encoded once per worker; others encode whole texts.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        if "cache" not in own:  # the worker keeps it from task to task
            tokenizer = Tokenizer.from_str(own["tokenizer"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            own["cache"] = id_cache(tokenizer) if encodes_by_word(json.loads(own["tokenizer"])) else None
            own["encode"] = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        ids_of = None if own["cache"] is None else own["cache"].__getitem__
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                ids = b"".join(map(ids_of, text.replace("\n", " ").split(" "))) if ids_of else own["encode"](text)
                ids += bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    length = len(part) // 4
                    out.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*out, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()], strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, piece, start (its document's tokens
    before it), length, ids_crc32, sequence_id and offset.  Sequence ids run
    from 0 and the pieces of a sequence leave no gap.  A null or empty text has
    only its end id.  Rows with the same doc_id are packed separately; a null
    doc_id is kept; other columns are ignored.
    """
    pieces = checkpoint_table(token_pieces(docs, tokenizer_path, size))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[r.length] = r.n
    runs = places(plan_sequences(counts))
    shared = docs.sparkSession.sparkContext.broadcast({c: runs[c].to_numpy(np.int64) for c in runs})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        r, far = shared.value, np.int64(1) << 50
        run = np.searchsorted(r["length"] * far + r["first"], length.to_numpy() * far + number.to_numpy(), "right") - 1
        i = number.to_numpy() - r["first"][run]
        each = r["each"][run]
        return pd.DataFrame({"sequence_id": r["sequence"][run] + i // each, "offset": r["offset"][run] + i % each * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    numbered = pieces.join(offsets, ["length", "task"]).withColumn("at", place(F.col("length"), F.col("earlier") + F.col("nth")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens.

    ``tokenizers`` is the folder of the tokenizer file; by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
