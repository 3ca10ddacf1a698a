"""Spans of e-mail addresses, network addresses, card numbers and phone numbers.

Patterns with check digits and ranges find the regular forms.  A character
tagger (``sequence_tagger``) adds irregular ones, such as a phone number without
a country code.  It reads overlapping windows of the text; a span cut by a
window's edge is left to the neighbour that holds it whole, and where spans of
different windows disagree, the surest one stands.  Every kind of span holds a
digit or an @, so windows without either are skipped without loss.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import sequence_tagger
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
DOUBTFUL = "doubtful"  # in training texts: may be any of them or none
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")  # a match never starts inside a number, so none is tried there
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Where an irregular form may stand: digits with up to three marks between them, and an @ between words.
NUMBERS = re.compile(r"[0-9](?:[^0-9A-Za-z\n]{0,3}[0-9])*")
LOOSE_AT = re.compile(r"\s@|@\s")
MAIL = re.compile(r"(?<=[\w ])@ ?[\w-]+(?: ?\. ?\w|$)")

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points

WINDOW, STEP = 96, 48
WIDE = 4 * WINDOW  # read around a span that no window holds whole
#: One class for digits, upper-case, lower-case and other letters, line breaks and the rest; each mark has its own.
MARKS = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CLASSES = 6 + len(MARKS)
SURE = 0.9  # least mean probability of the tags in an added span


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Regular forms, by kind as listed in KINDS, then by start."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        found = start < at and DOMAIN.match(text, at)
        if found:
            end = found.end()
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def doubtful_spans(text: str, spans: list[Span]) -> list[Span]:
    """Stretches outside ``spans`` that may be personal data in an irregular form, of kind DOUBTFUL.

    Numbers with too few digits for any kind are none, unless the text ends there.
    """
    free = list(text)
    for _, start, end in spans:
        free[start:end] = "\n" * (end - start)
    rest = "".join(free)
    found = [m.span() for m in MAIL.finditer(rest)]
    for m in NUMBERS.finditer(rest):
        digits = sum(c in "0123456789" for c in m[0])
        if digits >= 9 or (digits >= 4 and m[0].count(".") >= 3) or len(text) - m.end() < 4:
            found.append(m.span())
    return [(DOUBTFUL, *s) for s in found]


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    table = np.full(129, 5)
    table[48:58], table[65:91], table[97:123], table[10], table[128] = 1, 2, 3, 4, 0
    for i, mark in enumerate(MARKS):
        table[ord(mark)] = 6 + i
    return table[np.minimum(codes, 128)]


def window_starts(classes: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a digit or an @."""
    hits = np.flatnonzero((classes == 1) | (classes == 6 + MARKS.index("@"))) // STEP
    return np.unique(np.concatenate([hits, hits - 1])).clip(0) * STEP if len(hits) else hits


def cut_windows(classes: np.ndarray, starts: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """The windows as rows; behind the text they hold line breaks."""
    padded = np.concatenate([classes, np.full(width, 4)])
    return padded[starts[:, None] + np.arange(width)]


def allowed_moves() -> np.ndarray:
    """Tag 0 is no entity; kind k starts with tag 2k + 1 and goes on with 2k + 2."""
    moves = np.zeros((2 * len(KINDS) + 1,) * 2)
    for k in range(len(KINDS)):
        moves[:, 2 * k + 2] = -1e4
        moves[2 * k + 1 : 2 * k + 3, 2 * k + 2] = 0
    return moves


def made_up_examples(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Texts with spans in irregular forms, and numbers that are none of them."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda n=9: "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(1, n)))
    out = []
    for _ in range(count):
        text, spans = "", []
        while len(text) < 2 * WINDOW:
            text += " ".join(word() for _ in range(rng.randint(1, 8))) + rng.choice([" ", ": ", ", ", " (", "\n"])
            kind, value = rng.choice([
                ("phone", f"({number(3)}) {number(3)}-{number(4)}"),
                ("phone", f"{number(3)}-{number(3)}-{number(4)}"),
                ("phone", f"+{number(2)} {number(3)} {number(3)} {number(3)}"),
                ("email", f"{word()}.{word()}@{word()}.{rng.choice(['com', 'org', 'de'])}"),
                ("email", f"{word()}{number(2)} @ {word()}.{rng.choice(['com', 'net'])}"),
                ("ip", ".".join(str(rng.randint(0, 255)) for _ in range(4))),
                ("card", " ".join(number(4) for _ in range(4))),
                ("card", number(16)),
                (None, number(rng.randint(1, 6))),
                (None, f"{number(1)}.{number(1)}.{number(1)}"),
                (None, f"{number(4)}-{number(2)}-{number(2)}"),
                (None, "".join(rng.choices("0123456789abcdef", k=rng.randint(8, 40)))),
                (None, "".join(rng.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=20))),
                (None, f"${number(2)},{number(3)}.{number(2)}"),
            ])
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", ". ", ", ", ") ", "\n"])
        out.append((text, spans))
    return out


def train_tagger(labelled: list[tuple[str, list[Span]]]) -> sequence_tagger.Weights:
    """Fit the tagger to texts with their spans; windows without digits or @, or with a doubtful span, teach nothing."""
    x, y = [], []
    for text, spans in labelled:
        classes = character_classes(text)
        tags = np.zeros(len(classes), np.int64)
        for kind, start, end in spans:
            if kind == DOUBTFUL:
                tags[start:end] = -1
                continue
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
        starts = window_starts(classes)
        rows = cut_windows(tags, starts)
        rows[starts[:, None] + np.arange(WINDOW) >= len(tags)] = 0
        # a span that begins before the window begins again at its edge
        cut = (rows[:, 0] > 0) & (rows[:, 0] % 2 == 0)
        rows[cut, 0] -= 1
        known = (rows >= 0).all(1)
        x.append(cut_windows(classes, starts)[known])
        y.append(rows[known])
    return sequence_tagger.train(np.concatenate(x), np.concatenate(y), CLASSES, allowed_moves())


def tagged_spans(texts: list[str], weights: sequence_tagger.Weights) -> list[list[Span]]:
    """Spans that the tagger is sure of, one list per text, without overlaps.

    Irregular addresses may be long, and a window that holds one in part may tag
    that part only.  So an @ beside a space, and whatever all windows cut, are read
    again in a wider window around them, and what is found there comes first.
    """
    classes = [character_classes(t) for t in texts]
    starts = [window_starts(c) for c in classes]
    found: list[list[tuple[float, Span]]] = [[] for _ in texts]
    cut = read_windows(classes, starts, WINDOW, weights, found)
    around = lambda at: max(at - WIDE // 2, 0)
    wide = [{around(m.start()) for m in LOOSE_AT.finditer(t)} for t in texts]
    for text, start, end in cut:
        if not any(s < end and start < e for _, (_, s, e) in found[text]):
            wide[text].add(around(start // STEP * STEP))
    first: list[list[tuple[float, Span]]] = [[] for _ in texts]
    read_windows(classes, [np.array(sorted(w), np.int64) for w in wide], WIDE, weights, first)
    by_sureness = lambda spans: [s for _, s in sorted(spans, key=lambda x: (-x[0], x[1]))]
    return [without_overlaps(by_sureness(f) + by_sureness(g), []) for f, g in zip(first, found, strict=True)]


def read_windows(
    classes: list[np.ndarray], starts: list[np.ndarray], width: int, weights: sequence_tagger.Weights, found: list[list[tuple[float, Span]]]
) -> list[tuple[int, int, int]]:
    """Add the spans of each text's windows to ``found``; return those cut at a window's edge as (text, start, end)."""
    owner, cut = np.repeat(np.arange(len(starts)), [len(s) for s in starts]), []
    rows = np.concatenate([np.zeros((0, width), np.int64), *(cut_windows(c, s, width) for c, s in zip(classes, starts, strict=True))])
    begins = np.concatenate([np.zeros(0, np.int64), *starts])
    for first in range(0, len(rows), 1024):
        tags, probable = sequence_tagger.decode(rows[first : first + 1024], weights, allowed_moves())
        for i, start in zip(*np.nonzero(tags % 2), strict=True):
            end = start + 1
            while end < width and tags[i, end] == tags[i, start] + 1:
                end += 1
            text, begin = owner[first + i], begins[first + i]
            whole = (start > 0 or begin == 0) and (end < width or begin + width >= len(classes[text]))
            sure = float(probable[i, start:end].mean())
            end = min(begin + end, len(classes[text]))
            if not whole:
                cut.append((int(text), int(begin + start), int(end)))
            elif sure >= SURE and end > begin + start:
                found[text].append((sure, (KINDS[int(tags[i, start]) // 2], int(begin + start), int(end))))
    return cut


def without_overlaps(spans: list[Span], taken: list[Span]) -> list[Span]:
    """``spans`` in order, without those that overlap ``taken`` or an earlier one."""
    kept: list[Span] = []
    for s in spans:
        if all(s[2] <= t[1] or t[2] <= s[1] for t in (*taken, *kept)):
            kept.append(s)
    return kept


def plausible(text: str, span: Span) -> bool:
    """Whether an added span holds what its kind cannot do without."""
    value = text[span[1] : span[2]]
    digits = sum(c in "0123456789" for c in value)
    return {"email": "@" in value and "." in value, "ip": value.count(".") == 3 and digits >= 4, "card": 13 <= digits <= 19, "phone": 9 <= digits <= 15}[span[0]]


def labelled_sample(docs: DataFrame, text: str, most: int) -> list[tuple[str, list[Span]]]:
    """Up to ``most`` texts with a digit or an @, cut around the first, with their regular and doubtful spans.

    Texts are dealt into ``most`` groups by hash and one of each is taken, so no
    more than these ever reach the driver."""
    first = F.regexp_instr(text, F.lit("[0-9@]"))
    part = F.substring(F.col(text), F.greatest(first - 200, F.lit(1)), F.lit(400))
    parts = docs.select(part.alias("t"), first.alias("at")).filter("at > 0").withColumn("hash", F.xxhash64("t"))
    rows = parts.groupBy(F.pmod("hash", F.lit(most)).alias("group")).agg(F.min_by("t", "hash").alias("t")).collect()
    labelled = [(r.t, pattern_spans(r.t)) for r in sorted(rows)]
    return [(t, spans + doubtful_spans(t, spans)) for t, spans in labelled]


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans", most: int = 1500) -> DataFrame:
    """Add ``out``: an array of (kind, start, end, regular) for each text, by kind, then start.

    Positions count code points; end is exclusive.  ``regular`` spans come from
    the patterns, and spans of different kinds may overlap there; the tagger's
    own never overlap another.  It is trained on at most ``most`` texts of
    ``docs`` and on made-up irregular forms, so its cost does not grow with the
    corpus.  A null or empty text has no spans.  All other columns stay.
    """
    weights = train_tagger(labelled_sample(docs, text, most) + made_up_examples(500))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("regular", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,regular:boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            result: list[list[tuple]] = [[] for _ in batch]
            some = pa.compute.fill_null(pa.compute.match_substring_regex(batch, "[0-9@]"), False).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(some)
            for first in range(0, len(rows), 64):
                part = rows[first : first + 64]
                texts = [batch[int(i)].as_py() for i in part]
                for i, t, added in zip(part, texts, tagged_spans(texts, shared.value), strict=True):
                    regular = pattern_spans(t)
                    added = without_overlaps([s for s in added if plausible(t, s)], regular)
                    every = [(*s, True) for s in regular] + [(*s, False) for s in added]
                    result[i] = sorted(every, key=lambda s: (KINDS.index(s[0]), s[1]))
            yield pa.array([[dict(zip(("kind", "start", "end", "regular"), s, strict=True)) for s in r] for r in result], kind)

    return docs.withColumn(out, spans(F.col(text)))


def redact(text: str, spans: str = "spans"):
    """The text with each span replaced by its kind in brackets; overlapping spans become one.

    Spans are taken from the last to the first, so earlier positions stay right.
    """
    c = F.col
    merged = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda acc, s: F.when(s.start < acc["at"], F.struct(F.greatest(acc["at"], s.end).alias("at"), acc["done"].alias("done"))).otherwise(
            F.struct(s.end.alias("at"), F.concat(acc["done"], F.substring(c(text), acc["at"] + 1, s.start - acc["at"]), F.lit("["), F.upper(s.kind), F.lit("]")).alias("done"))
        ),
        lambda acc: F.concat(acc["done"], F.substring(c(text), acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(c(text))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every stored document: counts and a digest of the regular spans, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    regular = F.filter("spans", lambda s: s.regular)
    kinds = F.transform(regular, lambda s: s.kind)
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(shown(regular), 256).alias("base_sha256"),
        shown("spans").alias("spans"),
    )
