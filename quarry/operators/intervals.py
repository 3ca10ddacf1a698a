"""Joins of a table with itself on nearness instead of equality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pairs_within(df: DataFrame, key: str, at: Column | str, row_id: str, span: int) -> DataFrame:
    """All pairs of rows with one ``key`` whose whole numbers ``at`` differ by at most ``span``.

    Returns the key, ``first`` and ``second`` (their ``row_id``, ordered by
    ``at``, then by id) and ``gap``.  Each pair appears once.  Rows without a key
    or a number pair with none.

    Numbers are cut into bins as long as the span.  A later row can only pair
    with earlier ones of its own bin or the bin before, so it is sent to both and
    the join is on (key, bin): a key with very many rows is spread over its bins.
    """
    width = max(int(span), 1)
    place = F.col(at) if isinstance(at, str) else at
    rows = df.select(key, F.struct(place.alias("at"), F.col(row_id).alias("id")).alias("row")).where(F.col(key).isNotNull() & F.col("row.at").isNotNull())
    start = F.col("row.at") - F.pmod("row.at", F.lit(width))
    earlier = rows.withColumn("bin", start).alias("earlier")
    later = rows.withColumn("bin", F.explode(F.array(start, start - width))).alias("later")
    gap = F.col("later.row.at") - F.col("earlier.row.at")
    near = (F.col("earlier.row") < F.col("later.row")) & (gap <= span)
    same = (F.col(f"earlier.{key}") == F.col(f"later.{key}")) & (F.col("earlier.bin") == F.col("later.bin"))
    return earlier.join(later, same & near).select(
        F.col(f"earlier.{key}").alias(key), F.col("earlier.row.id").alias("first"), F.col("later.row.id").alias("second"), gap.alias("gap")
    )
