"""Set operations on whole rows.

``subtract`` keeps every left row that has no equal on the right, left
duplicates included.  That is neither SQL ``EXCEPT`` (which removes left
duplicates) nor ``EXCEPT ALL`` (which removes one copy per right match), so it
is written as a null-safe anti join against the distinct right rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows found on both sides (nulls equal nulls)."""
    return left.intersect(right)


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right; left duplicates are kept."""
    cols = left.columns
    other = right.select(*cols).distinct()
    renamed = other.toDF(*[f"_q_r{i}" for i in range(len(cols))])
    cond = None
    for i, c in enumerate(cols):
        term = left[c].eqNullSafe(renamed[f"_q_r{i}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left_anti")
