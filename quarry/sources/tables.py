"""Table loading and the shared storage area for intermediate results.

Jobs that write (snapshots, quarantine folders, per-round tables, stream
checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``: that folder is on storage every executor can reach, so
a lost executor never takes a written result with it.  Only a local session
without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        d = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(d)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/quarry/{purpose}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save to the cluster's reliable checkpoint folder and cut the lineage.

    Only the returned frame is checkpointed; keep using it instead of ``df``.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow input over the cluster's cores before CPU-heavy
    per-row work (splitting, regular expressions, JSON parsing, Python code).

    A small file read as one split would otherwise run that work in one task.
    An input that already arrives in at least ``min_partitions`` splits
    (default: the cluster's parallelism), as any large input does, is returned
    unchanged, so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def by_text_size(df: DataFrame, text: str, *keys: Column | str, part_bytes: int = 16 << 20) -> DataFrame:
    """Deal rows out by ``keys`` into parts of about ``part_bytes`` of text each.

    A step that keeps something for every distinct word of its task then needs
    the same memory however large the input's files and splits are.  An input
    of one part is only spread over the cores.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if total <= part_bytes:
        return spread(df)
    return df.repartition(max(-(-total // part_bytes), df.sparkSession.sparkContext.defaultParallelism), *keys)


def from_range(spark: SparkSession, start: int, end: int, slices: int | None = None, name: str = "value") -> DataFrame:
    """Integers from ``start`` to ``end``, both included, generated on the executors."""
    return spark.range(int(start), int(end) + 1, 1, slices).select(F.col("id").alias(name))
