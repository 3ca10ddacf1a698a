"""Steps whose memory or traffic must not follow the size of the input."""

from __future__ import annotations

import math
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from quarry.operators import upsert
from quarry.sources.tables import by_text_size
from quarry.streaming import incremental


def test_merge_sends_no_keys_through_the_driver(spark, tmp_path, capsys):
    spark.range(100).select("id", F.lit("a").alias("name"), F.current_timestamp().alias("updated_at")).write.parquet(f"{tmp_path}/now")
    changes = spark.range(90, 110).select("id", F.lit("b").alias("name"), F.lit("upsert").alias("op"), F.current_timestamp().alias("changed_at"))
    changes.write.parquet(f"{tmp_path}/changes")
    summary = upsert.summarize_changes(spark.read.parquet(f"{tmp_path}/changes"), "id", ["name"], ["changed_at"])
    merged = upsert.apply_summary(spark.read.parquet(f"{tmp_path}/now"), summary, "id", ["name"])
    merged.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in merged.groupBy("name").count().collect()} == {("a", 90), ("b", 20)}


def test_text_is_dealt_out_by_its_size(spark):
    rows = spark.range(0, 1000, 1, 1).select("id", F.repeat(F.lit("x"), 100).alias("value"))
    parts = by_text_size(rows, "value", "id", part_bytes=5000)
    assert parts.rdd.getNumPartitions() == 20
    assert parts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 150
    assert parts.select("id").distinct().count() == 1000


def test_busy_device_is_cut_down_before_its_sessions_are_ordered(spark):
    at = F.timestamp_seconds(F.col("id") % 7200).cast("timestamp_ntz")
    parts = spark.range(20_000).select(F.lit("d").alias("device_id"), at.alias("started"), at.alias("ended"), F.lit(1).cast("long").alias("pushes"), F.lit(0).cast("long").alias("opened"))
    left = incremental.merge_within_gap(parts, 30).collect()
    assert len(left) == 4 and sum(r.pushes for r in left) == 20_000
    [session] = incremental.merge_sessions(parts, 30).collect()
    assert session.pushes == 20_000 and (session.ended - session.started).total_seconds() == 7199
