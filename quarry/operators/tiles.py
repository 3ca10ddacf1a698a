"""A table stored so that look-ups in either of two columns read few of its files.

Sorted by one column only, a table serves look-ups in that column alone.  Here the
rows are cut into slabs of equal size along the first column, and each slab into
files of equal size along the second.  A value of the first column then lies in
one slab, or two at an edge, and a value of the second in a file or two of each
slab.  The smallest and largest values of every file are saved with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_index

FILE = "file_no"


def write_tiles(df: DataFrame, first: str, second: str, files: int, path: str) -> None:
    """Save ``df`` under ``path`` in at most ``files`` files of equal row counts, numbered by ``file_no``."""
    slabs = round(math.sqrt(files))
    per_slab = files // slabs
    cut = lambda i, n, parts: F.floor(F.col(i) * parts / F.col(n)).cast("int")
    placed = with_index(df, [first, second], "_q_i", total_col="_q_n").withColumn("_q_slab", cut("_q_i", "_q_n", slabs)).drop("_q_i", "_q_n")
    placed = with_index(placed, [second, first], "_q_i", partition_by="_q_slab", total_col="_q_n")
    placed = placed.withColumn(FILE, F.col("_q_slab") * per_slab + cut("_q_i", "_q_n", per_slab)).select(*df.columns, FILE)
    placed.repartition(slabs * per_slab, FILE).sortWithinPartitions(FILE, first, second).write.partitionBy(FILE).parquet(path)
    bounds = [f(c).alias(f"{name}_{c}") for c in (first, second) for name, f in (("least", F.min), ("most", F.max))]
    stored = df.sparkSession.read.schema(placed.schema).parquet(path)
    stored.groupBy(FILE).agg(*bounds).coalesce(1).write.parquet(f"{path}/_bounds")  # readers of the table skip names with _


def tiles_with(spark: SparkSession, path: str, column: str, low, high) -> list[int]:
    """Numbers of the files that may hold values of ``column`` from ``low`` to ``high``."""
    bounds = spark.read.parquet(f"{path}/_bounds")
    found = bounds.where((F.col(f"least_{column}") <= F.lit(high)) & (F.col(f"most_{column}") >= F.lit(low)))
    return sorted(r[0] for r in found.select(FILE).collect())


def look_up(spark: SparkSession, path: str, column: str, low, high) -> DataFrame:
    """Rows whose ``column`` lies between ``low`` and ``high``, both included; other files are not opened."""
    near = F.col(FILE).isin(tiles_with(spark, path, column, low, high))
    return spark.read.parquet(path).where(near & F.col(column).between(F.lit(low), F.lit(high)))
