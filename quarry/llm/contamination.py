"""Documents that hold benchmark questions, word for word or with other numbers and names.

Texts are compared as templates: numbers, names and units of measure become
typed placeholders, case and marks are dropped.  As a name is known by its
capital letter only, texts are also compared with their names as plain words,
which finds lower-cased and upper-cased copies.  Windows of ``WINDOW`` template
words are matched by hash.  A document's windows start at every ``STEP``-th word
only, a question's at every word, so each run of WINDOW + STEP - 1 equal
words holds a matching pair wherever it lies.  One more is asked for, because
the first word of a quoted question may look like a name.  Windows of templates
with fewer than ``PLAIN_WORDS`` words beside placeholders are looked up by their
words only, so there a copy with other numbers or names needs a window elsewhere.

A match fixes how document and question line up.  Along that line their words
are compared in full, and the longest stretch counts that is equal word for word
or whose slots agree: equal values in one text stand for equal values in the
other, as they do when a question is given new numbers.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WINDOW, STEP = 8, 5
LEAST_RUN = WINDOW + STEP  # shortest shared run of words that counts
PLAIN_WORDS = 4  # a template with fewer words beside placeholders says nothing, nor do marks with fewer words
BROADCAST_WINDOWS = 2_000_000  # a benchmark with more windows is joined by shuffle instead
SLOTS = 1 << 14  # hash values of the first words of short questions

FORMS = ("kinds", "numbers", "plain")
NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"  # placeholders
UNITS = "kg|g|mg|lbs?|oz|km|m|cm|mm|mi|miles?|ft|feet|inch|inches|l|ml|liters?|litres?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|pounds?|cents?|percent|degrees?|mph"

MARKS = r"[.,;:!?¿¡()\[\]{}\"'`*_…„\p{Pi}\p{Pf}]"  # may stand around a word without being part of it


def spaced(text: Column) -> Column:
    """The text with one space for each run of white space, and none at its ends."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))


def template(text: Column) -> Column:
    """The template words of a ``spaced`` text, one for each of its words, some of them empty.

    A word that starts with a digit is a number, a measure behind it is a unit,
    and a capitalised word inside a sentence is a name.
    """
    t = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}[^ ]*", NAME)
    t = F.regexp_replace(t, r"(?<![^ ])[-+$€£(]?[0-9][^ ]*", NUMBER)
    t = F.regexp_replace(t, f"(?<={NUMBER} )(?:{UNITS})(?![\\p{{L}}\\p{{N}}])[^ ]*", UNIT)
    return F.split(F.lower(F.regexp_replace(t, f"[^\\p{{L}}\\p{{N}} {NAME}{NUMBER}{UNIT}]+", "")), " ")


def forms(text: Column) -> Column:
    """A ``spaced`` text's words in three forms: as a template, with placeholders for numbers only, and as they are.

    A copy in lower or upper case shows no names, so it equals its question in
    the last two forms only.
    """
    both = F.struct(template(text).alias("kinds"), F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N} ]+", "")), " ").alias("plain"))
    numbers = lambda x: F.zip_with(x["kinds"], x["plain"], lambda kind, word: F.when(kind == NUMBER, kind).otherwise(word))
    return F.transform(F.array(both), lambda x: F.struct(x["kinds"].alias("kinds"), numbers(x).alias("numbers"), x["plain"].alias("plain")))


def tells(form: str, window: Column) -> Column:
    """Whether a question's window is worth looking up; as plain words it is unless it holds marks only."""
    words = F.size(F.filter(window, lambda w: ~w.isin(NAME, NUMBER, UNIT, "")))
    return words >= (1 if form == "plain" else PLAIN_WORDS)


def windows_of(words: Column, step: int, keep: Callable[[str, Column], Column] | None = None) -> Column:
    """Hashes of the windows that start at every ``step``-th word, those of all ``forms`` for each start.

    A window that ``keep`` refuses has no hash."""
    last = F.size(words["kinds"]) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))

    def window(form: str, start: Column) -> Column:
        part = F.slice(words[form], start + 1, F.lit(WINDOW))
        return F.when(keep(form, part), F.xxhash64(part)) if keep else F.xxhash64(part)

    return F.transform(starts, lambda i: F.array_distinct(F.array(*[window(f, i) for f in FORMS])))


def is_slot(word: Column) -> Column:
    return word.isin(NAME, NUMBER)


def once(value: Column) -> Column:
    """The value as a generated row, so that it is computed once however often it is used."""
    return F.explode(F.array(value))


def clashes(line: str, wrong: Callable[[Column], Column]) -> Column:
    """Positions (at, since) of the words that no stretch may hold."""
    return F.filter(F.transform(line, lambda w, i: F.when(wrong(w), F.struct(i.alias("at"), i.alias("since")))), lambda x: x.isNotNull())


def slot_clashes(line: str, key: str, other: str) -> Column:
    """Pairs of positions (at, since) whose slots hold one value in ``key`` but two in ``other``.

    Each slot is compared with the last one before it that holds the same value.
    """
    slots = F.transform(line, lambda w, i: F.when(w["slot"], F.struct(w[key].alias("key"), i.alias("at"), w[other].alias("other"))))
    slots = F.array_sort(F.filter(slots, lambda x: x.isNotNull()))
    pairs = F.zip_with(slots, F.slice(slots, 2, F.size(line)), lambda x, y: F.when((x["key"] == y["key"]) & (x["other"] != y["other"]), F.struct(y["at"].alias("at"), x["at"].alias("since"))))
    return F.filter(pairs, lambda x: x.isNotNull())


def longest_stretch(line: str, clashes: Column, telling: str) -> Column:
    """The longest stretch (first, n_words) of ``line`` that holds no clash's two positions together.

    Only stretches count that have ``LEAST_RUN`` words, ``PLAIN_WORDS`` of them ``telling``; without one, n_words is 0.
    """
    end = F.array(F.struct(F.size(line).alias("at"), F.size(line).alias("since")))
    zero = F.lit(0)

    def better(s: Column, x: Column) -> Column:
        length = x["at"] - s["low"]
        part = F.slice(line, s["low"] + 1, F.greatest(length, zero))
        return (length >= LEAST_RUN) & (length > s["n_words"]) & (F.size(F.filter(part, lambda w: w[telling])) >= PLAIN_WORDS)

    return F.aggregate(
        F.array_sort(F.concat(clashes, end)),
        F.struct(zero.alias("low"), zero.alias("first"), zero.alias("n_words")),
        lambda s, x: F.struct(
            F.greatest(s["low"], x["since"] + 1).alias("low"),
            F.when(better(s, x), s["low"]).otherwise(s["first"]).alias("first"),
            F.when(better(s, x), x["at"] - s["low"]).otherwise(s["n_words"]).alias("n_words"),
        ),
        lambda s: F.struct(s["first"].alias("first"), s["n_words"].alias("n_words")),
    )


def find_short_questions(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places (doc_id, item_id, first_word, n_words) where a text holds all words of a question with fewer than ``LEAST_RUN``.

    Case and marks around words do not matter.  Without such questions there is nothing to look for.
    """
    c = F.col
    words = lambda text: F.split(F.lower(F.regexp_replace(text, f"(?<![^ ]){MARKS}++(?=[^ ])|(?<=[^ ])(?<!{MARKS}){MARKS}++(?![^ ])", "")), " ")
    short = items.filter(F.size("item_words") < LEAST_RUN).withColumn("item", F.regexp_replace("item", f"^(?:{MARKS}| )+|(?<!{MARKS}| )(?:{MARKS}| )++$", ""))
    short = short.filter(c("item").rlike(r"[\p{L}\p{N}]")).select("item_id", words(c("item")).alias("words"))
    short = short.select("item_id", "words", F.size("words").alias("n_words"), F.xxhash64("words").alias("window"))
    # by the hash of a first word: the lengths of the questions that may start there, as bits
    slot = lambda word: F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")
    first = short.select(slot(c("words")[0]).alias("slot"), "n_words").groupBy("slot").agg(F.bit_or(F.expr("1 << n_words")).alias("bits"))
    bits = {r.slot: r.bits for r in first.collect()}  # at most one row per slot
    if not bits:
        return None
    table = F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(SLOTS))), ",").cast("array<int>")  # folded into one constant
    lengths = [n for n in range(1, LEAST_RUN) if any(b >> n & 1 for b in bits.values())]
    places = texts.select("doc_id", once(words(spaced(c("text")))).alias("words"))
    places = places.select("doc_id", "words", once(F.transform("words", lambda w: F.get(table, slot(w)))).alias("bits"))
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("bits", i) > 0)
    window = lambda i, n: F.when(F.get("bits", i).bitwiseAND(F.lit(1 << n)) > 0, F.xxhash64(F.slice("words", i + 1, F.lit(n))))
    windows = F.transform(starts, lambda i: F.struct(i.alias("first_word"), F.array(*[window(i, n) for n in lengths]).alias("windows")))
    places = places.select("doc_id", F.inline(windows)).select("doc_id", "first_word", F.explode("windows").alias("window"))
    return places.join(short.drop("words"), "window").select("doc_id", "item_id", "first_word", "n_words")

def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold questions of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word (where in the document the shared run
    starts, from 0) and n_words (its length), one row for each document and
    question that share a run of at least ``LEAST_RUN`` words that is equal or
    whose slots agree; of several such runs the longest.  Shorter questions are
    found where a document holds all their words.  Null or empty texts share
    nothing, rows without an id are left out, and rows that share an id count as
    one.  Other columns are ignored.
    """
    c = F.col
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    items = benchmark.filter("item_id is not null").select("item_id", spaced(c("text")).alias("item"))
    items = items.select("item_id", "item", F.explode(forms(c("item"))).alias("forms")).withColumn("item_words", c("forms.kinds"))
    known = items.select("item_id", F.size("item_words").alias("item_size"), F.posexplode(windows_of(c("forms"), 1, tells)).alias("item_at", "windows"))
    known = known.select("item_id", "item_size", "item_at", F.explode("windows").alias("window")).filter("window is not null")
    short = find_short_questions(texts, items)
    items = items.filter(F.size("item_words") >= WINDOW)  # so that no question goes uncounted
    small = known.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    near = F.broadcast if small else lambda df: df

    windows = texts.select("doc_id", F.explode(forms(spaced(c("text")))).alias("forms")).select("doc_id", F.posexplode(windows_of(c("forms"), STEP)).alias("at", "windows"))
    lines = windows.select("doc_id", "at", F.explode("windows").alias("window")).join(near(known), "window").select("doc_id", "item_id", "item_size", (c("at") * STEP - c("item_at")).alias("shift"))

    # only documents with a match are read again, in full, and each is split once for all its lines
    lines = lines.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "item_size", "shift")).alias("lines"))
    both = texts.join(lines, "doc_id").withColumn("text", once(spaced(c("text"))))
    both = both.select("doc_id", "lines", once(F.struct(template(c("text")).alias("kinds"), F.split("text", " ").alias("words"))).alias("doc"))
    both = both.select("doc_id", "doc", F.inline("lines")).withColumn("start", F.greatest("shift", F.lit(0)))
    length = F.greatest(F.least(F.size("doc.kinds") - c("start"), c("item_size") - c("start") + c("shift")), F.lit(0))
    part = lambda words: F.slice(words, c("start") + 1, length)
    both = both.select("doc_id", "item_id", "start", (c("start") - c("shift")).alias("item_start"), part("doc.kinds").alias("kinds"), part("doc.words").alias("words"))

    both = both.join(near(items), "item_id")
    item_part = lambda words: F.slice(words, c("item_start") + 1, F.size("kinds"))
    line = F.arrays_zip(
        c("kinds").alias("kind"),
        c("words").alias("word"),
        item_part(c("item_words")).alias("item_kind"),
        item_part(F.split("item", " ")).alias("item_word"),
    )
    value = lambda w: F.lower(F.btrim(w, F.lit(".,;:!?()\"'")))
    line = F.transform(line, lambda w: F.struct(
        (w["kind"] == w["item_kind"]).alias("alike"),
        (w["item_kind"] != "").alias("word"),
        (~w["item_kind"].isin(NAME, NUMBER, UNIT, "")).alias("plain"),
        (is_slot(w["kind"]) | is_slot(w["item_kind"])).alias("slot"),
        value(w["word"]).alias("a"),
        value(w["item_word"]).alias("b"),
    ))
    both = both.select("doc_id", "item_id", "start", once(line).alias("line"))
    equal = lambda w: (w["a"] == w["b"]) | (w["alike"] & ~w["slot"])
    other_words = clashes("line", lambda w: ~F.coalesce(equal(w), F.lit(False)))
    other_kinds = clashes("line", lambda w: ~F.coalesce(equal(w) | w["alike"], F.lit(False)))
    both = both.select("doc_id", "item_id", "start", F.inline(F.array(
        longest_stretch("line", other_words, "word"),
        longest_stretch("line", F.concat(other_kinds, slot_clashes("line", "a", "b"), slot_clashes("line", "b", "a")), "plain"),
    )))
    found = both.filter("n_words > 0").select("doc_id", "item_id", (c("start") + c("first")).alias("first_word"), "n_words")
    found = found.unionByName(short) if short else found
    best = F.max(F.struct("n_words", (-c("first_word")).alias("first"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-c("best.first")).alias("first_word"), "best.n_words")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document that holds a benchmark question, with the question and the place."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
