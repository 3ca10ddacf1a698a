"""Comma-separated person lines: fields, typed records and rejections.

A line is split at every comma, empty strings at the end of the split are
dropped (a line without any comma stays whole), and there is no quoting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_blank, java_split, java_trim

INTEGER_38 = r"^[+-]?[0-9]{1,38}$"


def fields(line: Column | str, sep: str = ",") -> Column:
    return java_split(line, sep)


def parse_name_age(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name``, ``age`` (DECIMAL(38,0)) and ``error`` to every line.

    ``error`` is null for an accepted line, else the first failing rule:
    'blank' (empty or only characters up to U+0020), 'missing_age' (fewer than
    two fields) or 'bad_age' (the trimmed second field is not an integer of at
    most 38 digits with an optional sign).  Rejected lines keep null fields.
    """
    parts = fields(value)
    age_text = java_trim(F.get(parts, 1))
    error = (
        F.when(is_blank(value), F.lit("blank"))
        .when(F.size(parts) < 2, F.lit("missing_age"))
        .when(~age_text.rlike(INTEGER_38), F.lit("bad_age"))
    )
    return (
        df.withColumn("_q_parts", parts)
        .withColumn("error", error)
        .withColumn("name", F.when(F.col("error").isNull(), F.get(F.col("_q_parts"), 0)))
        .withColumn(
            "age",
            F.when(F.col("error").isNull(), java_trim(F.get(F.col("_q_parts"), 1)).try_cast("decimal(38,0)")),
        )
        .drop("_q_parts")
    )


def parse_named_fields(df: DataFrame, names: Sequence[str], value: str = "value", required: bool = False) -> DataFrame:
    """Lines split into string columns named at run time.

    The i-th name takes the i-th field: the first unchanged, later ones trimmed
    of characters up to U+0020.  Lines with fewer fields than names are left
    out; extra fields are ignored.  With ``required`` the columns are declared
    non-null (every kept line has all its fields, so no value changes).
    """
    parts = fields(value)
    cols = []
    for i, n in enumerate(names):
        piece = F.get(F.col("_q_parts"), i)
        if required:
            piece = F.coalesce(piece, F.lit(""))
        cols.append((piece if i == 0 else java_trim(piece)).alias(n))
    return (
        df.select(parts.alias("_q_parts"))
        .where(F.size("_q_parts") >= len(names))
        .select(*cols)
    )
