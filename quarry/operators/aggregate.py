"""Keyed and global aggregation.

Built-in aggregates are used wherever they carry the meaning, so Spark can
combine partial results on the map side before the shuffle; a hot key then
costs one partial row per task, not one row per input row.

Some results depend on how rows are split into shards (a seed that is applied
once per shard, lists concatenated in shard order).  Those operators take the
shard as an explicit column, aggregate per (key, shard) and then merge per key,
so the answer never depends on the cluster's physical partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _list(x) -> list:
    if x is None:
        return []
    return [x] if isinstance(x, (str, Column)) else list(x)


# Ordered lists -------------------------------------------------------------


def ordered_list(value: ColumnLike, *order: ColumnLike) -> Column:
    """Aggregate: the values of a group as an array sorted by ``order`` (nulls kept)."""
    pairs = F.collect_list(F.struct(*[_c(o) for o in order], _c(value).alias("_q_v")))
    return F.transform(F.array_sort(pairs), lambda p: p["_q_v"])


def ordered_concat(value: ColumnLike, *order: ColumnLike, sep: str = "") -> Column:
    """Aggregate: the strings of a group joined in ``order``."""
    return F.array_join(ordered_list(value, *order), sep)


def concat_in_order(part: ColumnLike, order: ColumnLike) -> Column:
    """Aggregate for merging per-shard arrays: concatenate them in shard order."""
    return F.flatten(ordered_list(part, order))


def split_ordered_list(df: DataFrame, keys, value: ColumnLike, order_by, split: Column, out: str = "values") -> DataFrame:
    """Per key, all values in ``order_by`` order, built in two levels.

    Values are sorted in pieces per (key, split) in parallel, then the pieces
    are concatenated in split order, so a key holding a large share of all
    rows is sorted by many tasks.  ``split`` must never decrease along
    ``order_by`` (a day of a time order, a range of an id order).
    """
    ks = _list(keys)
    parts = df.groupBy(*ks, split.alias("_q_split")).agg(ordered_list(value, *_list(order_by)).alias("_q_piece"))
    return parts.groupBy(*ks).agg(concat_in_order("_q_piece", "_q_split").alias(out))


def split_ordered_concat(
    df: DataFrame, keys, value: ColumnLike, order_by, split: Column, out: str = "joined", sep: str = ""
) -> DataFrame:
    """Per key, the strings joined in ``order_by`` order, built in two levels as
    ``split_ordered_list``."""
    ks = _list(keys)
    parts = df.groupBy(*ks, split.alias("_q_split")).agg(ordered_concat(value, *_list(order_by), sep=sep).alias("_q_piece"))
    return parts.groupBy(*ks).agg(ordered_concat("_q_piece", "_q_split", sep=sep).alias(out))


def id_range(c: ColumnLike, width: int = 1 << 16) -> Column:
    """A split for id orders: consecutive ranges of ``width`` ids."""
    return F.floor(_c(c) / F.lit(width))


# Keyed ------------------------------------------------------------------------


def aggregate_by_shard(
    df: DataFrame, keys, shard: ColumnLike, partial: Sequence[Column], merge: Sequence[Column]
) -> DataFrame:
    """Two-level aggregation: ``partial`` per (keys, shard), then ``merge`` per key.

    ``merge`` sees the partial columns and the shard as ``_q_shard``.  This is
    how per-partition seeds and per-partition accumulators keep their meaning
    while the work is spread by Spark's own partial aggregation.
    """
    ks = _list(keys)
    return (
        df.groupBy(*ks, _c(shard).alias("_q_shard"))
        .agg(*partial)
        .groupBy(*ks)
        .agg(*merge)
    )


def fold_by_key_max_sum(df: DataFrame, keys, value: ColumnLike, shard: ColumnLike, seed: int, out: str = "total") -> DataFrame:
    """Per (key, shard): the larger of seed and the maximum; then the sum over shards."""
    part = F.greatest(F.lit(seed), F.max(_c(value))).alias("_q_part")
    return aggregate_by_shard(df, keys, shard, [part], [F.sum("_q_part").cast("bigint").alias(out)])


def count_by_key(df: DataFrame, keys, out: str = "cnt") -> DataFrame:
    return df.groupBy(*_list(keys)).agg(F.count(F.lit(1)).alias(out))


def count_by_value(df: DataFrame, out: str = "cnt") -> DataFrame:
    """Frequency of each whole row; null is a value of its own."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def last_by_key(df: DataFrame, keys, order_by, values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its last row in ``order_by``."""
    ks = _list(keys)
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[_c(o) for o in _list(order_by)]))
    return df.groupBy(*ks).agg(last.alias("_q_last")).select(*ks, *[F.col(f"_q_last.{v}").alias(v) for v in values])


# Global -------------------------------------------------------------------------


def is_empty(df: DataFrame, out: str = "is_empty") -> DataFrame:
    """One row telling whether ``df`` has no rows; reads at most one row."""
    return df.select(F.lit(1).alias("_q_one")).limit(1).agg((F.count(F.lit(1)) == 0).alias(out))


def fold_all(
    df: DataFrame, value: ColumnLike, shard: ColumnLike, shards: int, seed: int, out: str = "total", rounds: int = 1
) -> DataFrame:
    """Sum with a seed added once in each of ``shards`` shards (empty ones too) and
    once more when the shard results are merged.

    ``shard`` must lie in [0, shards).  With very many shards, several ``rounds``
    merge them into fewer and fewer groups, which changes no result.
    """
    spark = df.sparkSession
    parts = df.groupBy(_c(shard).cast("long").alias("_q_shard")).agg(F.sum(_c(value)).alias("_q_sum"))
    every = spark.range(int(shards)).withColumnRenamed("id", "_q_shard")
    per_shard = every.join(parts, "_q_shard", "left").select(
        "_q_shard", (F.coalesce(F.col("_q_sum"), F.lit(0)) + F.lit(seed)).alias("_q_part")
    )
    for left in range(rounds - 1, 0, -1):
        groups = math.ceil(shards ** (left / rounds))
        per_shard = per_shard.groupBy((F.col("_q_shard") % groups).alias("_q_shard")).agg(F.sum("_q_part").alias("_q_part"))
    return per_shard.agg((F.sum("_q_part") + F.lit(seed)).cast("bigint").alias(out))


# Estimates ------------------------------------------------------------------------


def normal_quantile(confidence: float) -> float:
    """Two-sided normal quantile z for a confidence level such as 0.95."""
    if not 0.0 < confidence < 1.0:
        raise ValueError("confidence must lie strictly between 0 and 1")
    return NormalDist().inv_cdf(0.5 + confidence / 2.0)


def estimate_columns(k: Column, fraction: float, confidence: float) -> list[Column]:
    """estimate = k / f with low/high = estimate -+ z * sqrt(k * (1 - f)) / f, low >= 0."""
    z = normal_quantile(confidence)
    f = float(fraction)
    est = k.cast("double") / F.lit(f)
    half = F.lit(z) * F.sqrt(k.cast("double") * F.lit(1.0 - f)) / F.lit(f)
    return [
        est.alias("estimate"),
        F.greatest(est - half, F.lit(0.0)).alias("low"),
        (est + half).alias("high"),
    ]


def count_approx(sampled: DataFrame, fraction: float, confidence: float = 0.95) -> DataFrame:
    """Row-count estimate from a sample drawn with probability ``fraction``."""
    k = F.count(F.lit(1))
    return sampled.agg(*estimate_columns(k, fraction, confidence), F.lit(float(confidence)).alias("confidence"))


def count_by_value_approx(sampled: DataFrame, keys, fraction: float, confidence: float = 0.95) -> DataFrame:
    """Per-value count estimates from a sample; values absent from the sample are not reported."""
    k = F.count(F.lit(1))
    return sampled.groupBy(*_list(keys)).agg(*estimate_columns(k, fraction, confidence))


def count_distinct_approx(df: DataFrame, column: ColumnLike, rsd: float = 0.05, with_exact: bool = False) -> DataFrame:
    """HyperLogLog++ estimate of the distinct count (``rsd`` is its relative error)."""
    est = F.approx_count_distinct(_c(column), rsd).cast("bigint").alias("estimate")
    if not with_exact:
        return df.agg(est)
    return df.agg(est, F.count_distinct(_c(column)).cast("bigint").alias("exact"))
