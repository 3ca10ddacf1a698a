"""Equi-joins, co-grouping, cartesian products and positional zips.

A row whose join key is null can never match under SQL equality.  When such
rows are common (anonymous devices, say) a hash-partitioned outer join would
send all of them to the one reducer that owns the null hash, so the outer
joins here route null-key rows around the shuffle and add them back with the
other side's columns set to null.  Non-null hot keys are left to adaptive
execution, which splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregate import ordered_list
from quarry.operators.ordering import with_index


def _null_columns(side: DataFrame, skip: Sequence[str] = ()) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in side.schema.fields if f.name not in skip]


def _cond(left: DataFrame, right: DataFrame, left_key: str, right_key: str, null_safe: bool) -> Column:
    lk, rk = left[left_key], right[right_key]
    return lk.eqNullSafe(rk) if null_safe else lk == rk


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str, null_safe: bool = False) -> DataFrame:
    """Every matching pair; with ``null_safe`` a null key matches a null key."""
    return left.join(right, _cond(left, right, left_key, right_key, null_safe), "inner")


def join_left(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every left row, with the matching right rows or nulls."""
    keyed = left.where(F.col(left_key).isNotNull())
    matched = keyed.join(right, keyed[left_key] == right[right_key], "left")
    unkeyed = left.where(F.col(left_key).isNull()).select("*", *_null_columns(right))
    return matched.unionByName(unkeyed)


def join_right(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Every right row, with the matching left rows or nulls."""
    keyed = left.where(F.col(left_key).isNotNull())
    return keyed.join(right, keyed[left_key] == right[right_key], "right")


def join_full(left: DataFrame, right: DataFrame, left_key: str, right_key: str, key_out: str | None = None) -> DataFrame:
    """Matched pairs plus unmatched rows of both sides.

    With ``key_out`` one key column of that name is added, taken from whichever
    side is present.
    """
    keyed = left.where(F.col(left_key).isNotNull())
    matched = keyed.join(right, keyed[left_key] == right[right_key], "full")
    unkeyed = left.where(F.col(left_key).isNull()).select("*", *_null_columns(right))
    out = matched.unionByName(unkeyed)
    if key_out:
        out = out.withColumn(key_out, F.coalesce(F.col(left_key), F.col(right_key)))
    return out


def cogroup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_value: str,
    right_value: str,
    key_out: str = "key",
    left_out: str = "left_values",
    right_out: str = "right_values",
    split_width: int | None = None,
) -> DataFrame:
    """One row per key found on either side, with each side's values as an
    ascending list; a side without rows gives an empty list.  Null keys group
    together, as the pair-RDD operator groups them.

    Both sides are tagged and unioned, so there is no join.  Whole-number values
    can be sorted in ranges of ``split_width`` first, which are then concatenated,
    so that many tasks share the sorting of a busy key.
    """
    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType
    both = left.select(
        F.col(left_key).alias("_q_k"), F.col(left_value).alias("_q_l"), F.lit(None).cast(rt).alias("_q_r")
    ).unionByName(
        right.select(F.col(right_key).alias("_q_k"), F.lit(None).cast(lt).alias("_q_l"), F.col(right_value).alias("_q_r"))
    )
    split = F.floor(F.coalesce(F.col("_q_l"), F.col("_q_r")) / F.lit(split_width)) if split_width else F.lit(0)
    parts = both.groupBy("_q_k", split.alias("_q_split")).agg(
        F.array_sort(F.collect_list("_q_l")).alias("_q_lp"), F.array_sort(F.collect_list("_q_r")).alias("_q_rp")
    )
    return parts.groupBy(F.col("_q_k").alias(key_out)).agg(
        F.flatten(ordered_list("_q_lp", "_q_split")).alias(left_out), F.flatten(ordered_list("_q_rp", "_q_split")).alias(right_out)
    )


def cartesian(left: DataFrame, right: DataFrame, broadcast_max_rows: int | None = None) -> DataFrame:
    """All pairs of rows.

    Give ``broadcast_max_rows`` when ``right`` is expected to be small: at most
    that many rows plus one are counted, and only within the bound is it
    broadcast; otherwise Spark plans the product without a broadcast.
    """
    if broadcast_max_rows is not None and right.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        return left.crossJoin(F.broadcast(right))
    return left.crossJoin(right)


def zip_rows(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
    index_col: str = "idx",
) -> DataFrame:
    """Pair the i-th row of each side; the job fails if the row counts differ.

    The check needs no extra pass: numbering already counts both sides, and a
    full join on the position raises an error on any unpaired row or count
    mismatch when the result is computed.
    """
    a = with_index(left, left_order, index_col=index_col, total_col="_q_na")
    b = with_index(right, right_order, index_col="_q_idx_r", total_col="_q_nb")
    joined = a.join(b, a[index_col] == b["_q_idx_r"], "full")
    ok = F.col("_q_na").isNotNull() & F.col("_q_nb").isNotNull() & (F.col("_q_na") == F.col("_q_nb"))
    checked = joined.withColumn(
        "_q_check",
        F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("cannot zip inputs of different sizes"))),
    )
    return checked.where(F.col("_q_check")).drop("_q_na", "_q_nb", "_q_idx_r", "_q_check")


def zip_shards(
    left: DataFrame,
    right: DataFrame,
    shard_col: str,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
    position_col: str = "k",
) -> DataFrame:
    """Pair rows position by position within equal shards; unpaired rows of the
    longer shard are dropped.  Both sides must carry ``shard_col``."""
    a = with_index(left, left_order, index_col=position_col, partition_by=shard_col)
    b = with_index(right, right_order, index_col=position_col, partition_by=shard_col)
    return a.join(b, [shard_col, position_col])


def null_safe_condition(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(lambda x, y: x & y, [left[c].eqNullSafe(right[c]) for c in columns])


__all__ = [
    "cartesian",
    "cogroup",
    "join_full",
    "join_inner",
    "join_left",
    "join_right",
    "null_safe_condition",
    "ordered_list",
    "zip_rows",
    "zip_shards",
]
