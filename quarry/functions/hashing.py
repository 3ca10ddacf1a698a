"""Repeatable per-key random numbers.

``uniform_hash`` maps a key and an integer seed to a number in [0, 1):
the first 8 hexadecimal digits of MD5("<seed>:<key>"), read as an unsigned
integer and divided by 2^32.  It depends only on the key, never on partitioning,
so every sampling operator built on it returns the same rows on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_hash(key: Column | str, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def poisson_cdf(mean: float, upper: float = 1.0 - 1.0 / TWO_POW_32) -> list[float]:
    """CDF values F(0), F(1), ... of a Poisson variable, up to the first above ``upper``.

    Since every ``uniform_hash`` value is at most 1 - 2^-32, later values can
    never be at or below it and are left out.
    """
    if mean < 0:
        raise ValueError("mean must not be negative")
    out: list[float] = []
    term = math.exp(-mean)
    total = term
    j = 0
    while True:
        out.append(total)
        if total > upper or j > 10_000:
            return out
        j += 1
        term *= mean / j
        total += term
