"""Positions, sorting and top-k.

A DataFrame has no row order, so every operator here takes an explicit
``order_by`` that must be a total order (rows equal in it must be
indistinguishable in the output).

``with_index`` numbers rows 0..n-1 without moving the table into one
partition: rows are range-partitioned on the order and numbered inside each
range, and each range then adds the count of all earlier ranges.  The numbered
ranges are checkpointed before they are counted: range boundaries are sampled
anew on every evaluation, so counts and rows must come from the same one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import checkpoint_table

ColumnLike = Column | str


def _cols(cs: Sequence[ColumnLike] | ColumnLike) -> list[Column]:
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _names(cs: Sequence[str] | str | None) -> list[str]:
    if cs is None:
        return []
    return [cs] if isinstance(cs, str) else list(cs)


def _default_ranges(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_index(
    df: DataFrame,
    order_by: Sequence[ColumnLike] | ColumnLike,
    index_col: str = "idx",
    partition_by: Sequence[str] | str | None = None,
    total_col: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the gap-free 0-based position in ``order_by``.

    With ``partition_by`` the position restarts at 0 in every group; groups may
    be few and huge, because the numbering is still spread over ``ranges`` range
    partitions of the whole table.  ``total_col`` adds the row count of the
    whole table (or of the group).
    """
    groups = _names(partition_by)
    # rows equal in the order (copies of one row) are told apart by where they
    # were read, so even a huge run of copies can be split over several ranges
    tie = df.withColumn("_q_tie", F.monotonically_increasing_id())
    order = [F.col(g) for g in groups] + _cols(order_by) + [F.col("_q_tie")]
    ranged = tie.repartitionByRange(ranges or _default_ranges(df), *order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    tagged = checkpoint_table(ranged.drop("_q_tie").withColumns({"_q_range": F.spark_partition_id(), "_q_row": row}))

    # one row per range and group: where the group starts there, and its rows in earlier ranges
    keys = [f"_q_key{i}" for i in range(len(groups))]
    parts = tagged.groupBy("_q_range", *[F.col(g).alias(k) for g, k in zip(groups, keys)]).agg(
        F.min("_q_row").alias("_q_first"), F.count(F.lit(1)).alias("_q_n")
    )
    whole = Window.partitionBy(*(keys or [F.lit(0)]))
    earlier = whole.orderBy("_q_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_q_range").alias("_q_part"),
        *keys,
        (F.coalesce(F.sum("_q_n").over(earlier), F.lit(0)) - F.col("_q_first")).alias("_q_offset"),
        F.sum("_q_n").over(whole).alias("_q_total"),
    )
    same = [F.col("_q_range") == F.col("_q_part"), *[F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]]
    out = tagged.join(offsets if groups else F.broadcast(offsets), same)
    out = out.withColumn(index_col, F.col("_q_offset") + F.col("_q_row"))
    if total_col:
        out = out.withColumn(total_col, F.col("_q_total"))
    return out.drop("_q_range", "_q_row", "_q_part", "_q_offset", "_q_total", *keys)


def with_unique_id(
    df: DataFrame,
    shard: ColumnLike,
    shards: int,
    order_by: Sequence[ColumnLike] | ColumnLike,
    id_col: str = "uid",
) -> DataFrame:
    """Add ``k * shards + shard``, k being the row's position within its shard.

    ``shard`` must lie in [0, shards).  Ids are unique; gaps appear where shards
    differ in size.
    """
    s = F.col(shard) if isinstance(shard, str) else shard
    tagged = df.withColumn("_q_shard", s.cast("long"))
    numbered = with_index(tagged, order_by, index_col="_q_k", partition_by="_q_shard")
    return numbered.withColumn(
        id_col, F.col("_q_k") * F.lit(int(shards)) + F.col("_q_shard")
    ).drop("_q_k", "_q_shard")


def assign_batches(
    df: DataFrame, order_by: Sequence[ColumnLike] | ColumnLike, batches: int, batch_col: str = "batch"
) -> DataFrame:
    """Cut the ordered rows into ``batches`` contiguous near-equal batches.

    Row i of N goes to batch floor(((i + 1) * batches - 1) / N), so sizes differ
    by at most one and the larger batches come last.
    """
    numbered = with_index(df, order_by, index_col="_q_i", total_col="_q_N")
    b = F.floor(((F.col("_q_i") + 1) * F.lit(int(batches)) - 1) / F.col("_q_N")).cast("int")
    return numbered.withColumn(batch_col, b).drop("_q_i", "_q_N")


def first_rows(
    df: DataFrame, order_by: Sequence[ColumnLike] | ColumnLike, n: int, pos_col: str | None = None, base: int = 0
) -> DataFrame:
    """The first ``n`` rows of the order, with their position when ``pos_col`` is given.

    ``orderBy`` followed by ``limit`` plans as a top-k per partition and one
    small merge, never a full sort; only the ``n`` kept rows get numbered.
    """
    order = _cols(order_by)
    top = df.orderBy(*order).limit(int(n))
    if pos_col is None:
        return top
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.withColumn(pos_col, (F.row_number().over(w) - 1 + base))


def top_k(df: DataFrame, value: str, k: int, tie_break: Sequence[ColumnLike] = (), rank_col: str | None = None) -> DataFrame:
    """The ``k`` largest values, duplicates kept."""
    return first_rows(df, [F.col(value).desc(), *_cols(list(tie_break))], k, rank_col, base=1)


def bottom_k(df: DataFrame, value: str, k: int, tie_break: Sequence[ColumnLike] = (), rank_col: str | None = None) -> DataFrame:
    """The ``k`` smallest values, duplicates kept."""
    return first_rows(df, [F.col(value).asc(), *_cols(list(tie_break))], k, rank_col, base=1)
