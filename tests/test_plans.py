"""Physical plans: filters and projections reach the scan, aggregations combine
on the map side, Python runs only in the operators meant for it, and no
numbering step funnels a whole table into one partition."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from quarry.plans import people, people_changes, push_order, push_people, push_user_code, pushes


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_day_filters_and_projections_reach_the_scan(spark, folder):
    p = plan(pushes.devices_on_both_days(spark, folder))
    assert "PushedFilters" in p and "partition_date" in p.split("PushedFilters")[1].split("\n")[0]
    assert "ReadSchema: struct<device_id:string,partition_date:string>" in p
    p = plan(pushes.pushes_per_device(spark, folder))
    assert "ReadSchema: struct<device_id:string>" in p


def test_positions_use_range_partitions(spark, folder):
    out = push_order.pushes_sorted_by_latency(spark, folder)
    parts = out.groupBy(F.spark_partition_id().alias("p")).agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("pos").alias("n")).orderBy("lo").collect()
    assert len(parts) > 2 and all(r.hi - r.lo + 1 == r.n for r in parts)
    # the only single-partition exchange carries the per-range counts, not rows
    for line in plan(out).splitlines():
        if "SinglePartition" in line and "Exchange" in line:
            assert "Window" not in line


def test_outer_join_keeps_null_keys_out_of_the_shuffle(spark, folder):
    p = plan(push_people.push_people_left_join(spark, folder))
    assert "Union" in p and "isnull(user_id" in p.replace(" ", "").lower()


def test_python_only_where_user_code_runs(spark, folder):
    assert "ArrowEvalPython" in plan(push_user_code.normalize_category_udf(spark, folder))
    assert "MapInPandas" in plan(push_user_code.device_latency_aggregator(spark, folder))
    merge = people_changes.apply_changes(people.people(spark, folder), people.updates(spark, folder))
    for df in (merge, pushes.push_payload_fields(spark, folder)):
        text = plan(df)
        assert "Python" not in text and "Pandas" not in text


def test_spreading_leaves_wide_inputs_alone(spark):
    from quarry.sources.tables import spread

    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert "Exchange" not in plan(spread(wide))
    narrow = spark.range(0, 1000, 1, 1)
    assert "RoundRobinPartitioning" in plan(spread(narrow))
