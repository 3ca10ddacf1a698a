"""Repeatable sampling keyed on a row key.

Spark's seeded ``sample`` changes whenever the partitioning changes.  These
operators instead derive a number u in [0, 1) from the key and the seed
(``quarry.functions.uniform_hash``), so the same parameters always give the
same rows, and rows sharing a key are kept or dropped together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import TWO_POW_32, poisson_cdf, uniform_hash
from quarry.operators.ordering import with_index
from quarry.sources.tables import checkpoint_table


def sample_bernoulli(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row whose u is below ``fraction``."""
    return df.where(uniform_hash(key, seed) < F.lit(float(fraction)))


def poisson_copies(df: DataFrame, key: str, fraction: float, seed: int, copies_col: str = "_q_copies") -> DataFrame:
    """Add the number of copies a Poisson(fraction) draw at u gives: how many CDF
    values F(0), F(1), ... are at or below u."""
    cdf = F.array(*[F.lit(v) for v in poisson_cdf(float(fraction))])
    u = uniform_hash(key, seed)
    return df.withColumn(copies_col, F.size(F.filter(cdf, lambda x: x <= u)))


def sample_poisson(df: DataFrame, key: str, fraction: float, seed: int, copy_col: str = "copy") -> DataFrame:
    """Sample with replacement: each row appears c times, numbered 0..c-1."""
    counted = poisson_copies(df, key, fraction, seed)
    return counted.where(F.col("_q_copies") > 0).withColumn(
        copy_col, F.explode(F.sequence(F.lit(0), F.col("_q_copies") - 1))
    ).drop("_q_copies")


def sample_exact(df: DataFrame, key: str, n: int, seed: int, u_col: str = "u") -> DataFrame:
    """Exactly ``n`` distinct keys (all if fewer): those with the smallest u,
    ties broken by key.

    Only keys whose u lies below a threshold sized from the row count reach the
    shuffle that removes repeated keys; if fewer than ``n`` distinct keys pass
    (many repeated keys, or an unlucky draw), the full distinct set is used, so
    the answer is always exact.  The final pick plans as a top-n.
    """
    rows = df.count()
    if rows == 0:
        return df.select(key).withColumn(u_col, uniform_hash(key, seed)).limit(0)
    margin = n + 8.0 * math.sqrt(n) + 64.0
    threshold = min(1.0, margin / rows)
    keys = df.select(key)
    if threshold < 1.0:
        # the few candidates are saved to reliable storage, so the table is
        # scanned once to find them and not again to pick from them
        candidates = checkpoint_table(keys.where(uniform_hash(key, seed) < F.lit(threshold)).distinct())
        if candidates.count() >= n:
            keys = candidates
        else:
            keys = keys.distinct()
    else:
        keys = keys.distinct()
    return keys.withColumn(u_col, uniform_hash(key, seed)).orderBy(u_col, key).limit(int(n))


def sample_with_replacement(df: DataFrame, order_by: list, n: int | None, seed: int, draw_col: str = "draw") -> DataFrame:
    """Exactly ``n`` rows drawn with replacement, by default as many as ``df`` has.

    Draw i takes the row at position h(i) mod N of ``order_by`` (a total order),
    h(i) being the first 15 hexadecimal digits of MD5("<seed>:<i>").  An empty
    table gives no rows.
    """
    placed = checkpoint_table(with_index(df, order_by, index_col="_q_pos"))
    total = placed.count()
    draws = df.sparkSession.range((total if n is None else int(n)) if total else 0).withColumnRenamed("id", draw_col)
    digest = F.substring(F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(draw_col).cast("string"))), 1, 15)
    picked = draws.withColumn("_q_pos", F.conv(digest, 16, 10).cast("long") % F.lit(max(total, 1)))
    return picked.join(placed, "_q_pos").drop("_q_pos")


def sample_weighted(df: DataFrame, key: str, weight: str, n: int, seed: int, draw_col: str = "draw_key") -> DataFrame:
    """Exactly ``n`` different keys, likelier the larger their ``weight``; all if there are fewer.

    Each key draws an exponential waiting time that its weight shortens, and the
    ``n`` shortest win, ties by key.  ``df`` has one row per key.
    """
    wait = -F.log(uniform_hash(key, seed) + F.lit(1 / TWO_POW_32)) / F.col(weight)
    return df.withColumn(draw_col, wait).orderBy(draw_col, key).limit(int(n))
