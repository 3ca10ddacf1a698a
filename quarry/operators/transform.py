"""Row-wise projections, filters and reshaping, all as Column expressions.

Each operator keeps Catalyst in charge: filters stay pushable, projections
prune the scan, and nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def match_cases(df: DataFrame, cases: Sequence[tuple[Column, Column]], out: str, keep: Sequence[str] = ()) -> DataFrame:
    """Map each row by the first matching case; rows matching no case are dropped.

    The filter is on the conditions themselves, so a case whose result is null
    still keeps its row.
    """
    any_case = None
    chain = None
    for cond, value in cases:
        any_case = cond if any_case is None else (any_case | cond)
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return df.where(any_case).select(*keep, chain.alias(out))


def rename_columns(df: DataFrame, *names: str) -> DataFrame:
    """Rename by position; with no names the frame is returned unchanged."""
    return df.toDF(*names) if names else df


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to a record type by name: reorder, cast, drop extra columns."""
    return df.to(schema)


def row_to_map(names: Sequence[str]) -> Column:
    """A map from each chosen field name to the field as text (null stays null)."""
    parts = []
    for n in names:
        parts += [F.lit(n), F.col(n).cast("string")]
    return F.create_map(*parts)
