"""Parquet folders: appends, save modes and lossless snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("error", "append", "overwrite", "ignore")


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write rows to a Parquet folder under a save mode.

    ``error`` fails when the folder exists, ``append`` adds files, ``overwrite``
    replaces the folder's content and ``ignore`` does nothing when it exists.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    df.write.mode(mode).parquet(path)


def try_write_parquet(df: DataFrame, path: str, mode: str) -> bool:
    """Write as ``write_parquet``; return True when the save mode refused the write."""
    try:
        write_parquet(df, path, mode)
    except AnalysisException as e:
        if e.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return True
    return False


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Save a binary copy with nested types, null structs and list order intact."""
    df.write.mode("error").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_by_outcome(df: DataFrame, outcome, path: str, column: str = "outcome") -> DataFrame:
    """Write every row once into ``path/<column>=<value>/`` by its outcome
    (accepted, rejected, ...) and read the folder back.

    Jobs that set bad rows aside thus compute their parse once: both outputs
    and the returned rows come from the same write.
    """
    df.withColumn(column, outcome).write.mode("error").partitionBy(column).parquet(path)
    return df.sparkSession.read.parquet(path)
