"""Storage of the push table for quick look-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.tiles import write_tiles
from quarry.plans.pushes import pushes
from quarry.sources.tables import new_folder


def cluster_pushes_by_device_and_time(spark: SparkSession, folder: str, n: int = 64, target: str | None = None) -> DataFrame:
    """Store the push table in at most ``n`` files so that one device's pushes and one
    day's pushes each lie in few of them: (push_id, device_id, push_ts, file_no)."""
    target = target or new_folder(spark, "pushes-by-device-and-time")
    rows = pushes(spark, folder)
    write_tiles(rows, "device_id", "push_ts", n, target)
    stored = spark.read.schema(rows.withColumn("file_no", F.lit(0)).schema).parquet(target)
    return stored.select("push_id", "device_id", "push_ts", "file_no")
