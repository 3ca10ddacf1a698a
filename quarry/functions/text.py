"""String expressions with the exact semantics the jobs promise.

Spark's own ``split`` keeps trailing empty strings and its ``trim`` removes only
spaces.  The jobs follow the JVM ``String`` conventions instead: ``split`` drops
trailing empty strings, ``trim`` strips every character up to U+0020.  These
helpers state those rules once, as plain Column expressions, so that they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a JVM String.trim() removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Letters, digits and marks (Unicode general categories L, N and M).
WORD_CHARS_REGEX = r"[\p{L}\p{N}\p{M}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for an empty string or one made only of characters up to U+0020."""
    return java_trim(c) == F.lit("")


def normalize_code(c: Column | str) -> Column:
    """Trimmed, lower-cased code; empty or null gives null."""
    t = F.lower(java_trim(c))
    return F.when(t != F.lit(""), t)


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end, as a text-file reader does."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def drop_trailing_empty(arr: Column) -> Column:
    """Remove empty strings at the end of an array of strings."""
    # position, counted from the end, of the last non-empty element (0 if none)
    from_end = F.array_position(F.reverse(F.transform(arr, lambda x: x != F.lit(""))), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(arr) - from_end + 1)
    return F.slice(arr, F.lit(1), keep)


def java_split(c: Column | str, regex: str) -> Column:
    """Split like a JVM ``String.split(regex)``.

    Input without any separator comes back whole (so an empty string gives one
    empty element); otherwise every piece is kept except empty strings at the end.
    """
    s = _col(c)
    return F.when(~s.rlike(regex), F.array(s)).otherwise(drop_trailing_empty(F.split(s, regex, -1)))


def split_words(line: Column | str) -> Column:
    """Words of one text line: one trailing CR removed, split at every single space.

    An empty line gives one empty word, a line of only spaces gives none, and a
    double space gives an empty word between its neighbours.  Tabs, no-break
    spaces and punctuation stay inside words.
    """
    text = strip_trailing_cr(line)
    cut = F.rtrim(text)  # spaces at the end would only give empty words that are dropped
    return F.when((cut == "") & (text != ""), F.array().cast("array<string>")).otherwise(F.split(cut, " ", -1))


def word_runs(line: Column | str) -> Column:
    """Maximal runs of letters, digits and marks (everything else separates)."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_CHARS_REGEX), 0)


def comma_pieces(c: Column | str) -> Column:
    """Split a comma list, trim each piece and drop empty pieces; null stays null."""
    parts = F.transform(F.split(_col(c), ",", -1), lambda x: java_trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))
