"""Sources and sinks, physical layout, views and user-function operators."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.operators import custom, views
from quarry.sources import catalog, delimited, files, tables


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")


def test_ranges(spark):
    r = tables.from_range(spark, 1, 10, 3)
    assert [x.value for x in r.orderBy("value").collect()] == list(range(1, 11))
    assert tables.from_range(spark, 5, 4).count() == 0


def test_delimited_lines(spark):
    # made-up roster lines with the usual defects
    rows = ["Ines, 31", "Otto,47", "Wanda, 22, extra", "Solo", "", " \t", "Bad, x", "Big, 1" + "0" * 40, ", 7", "Neg,-3"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "line_id INT, value STRING")
    got = [(r.name, None if r.age is None else int(r.age), r.error) for r in delimited.parse_name_age(df).orderBy("line_id").collect()]
    assert got == [
        ("Ines", 31, None), ("Otto", 47, None), ("Wanda", 22, None), (None, None, "missing_age"),
        (None, None, "blank"), (None, None, "blank"), (None, None, "bad_age"), (None, None, "bad_age"),
        ("", 7, None), ("Neg", -3, None),
    ]
    named = delimited.parse_named_fields(df, ["name", "age"]).collect()
    assert ("Ines", "31") in [tuple(r) for r in named] and len(named) == 7


def test_save_modes_and_snapshots(spark, scratch):
    df = spark.createDataFrame([(1, [("a", None)])], "k INT, items ARRAY<STRUCT<x: STRING, y: INT>>")
    path = os.path.join(scratch, "p")
    files.write_parquet(df, path)
    assert files.try_write_parquet(df, path, "error") is True
    assert files.try_write_parquet(df, path, "ignore") is False and files.read_parquet(spark, path).count() == 1
    files.write_parquet(df, path, "append")
    assert files.read_parquet(spark, path).count() == 2
    files.write_parquet(df, path, "overwrite")
    assert files.read_parquet(spark, path).count() == 1
    snap = os.path.join(scratch, "snap")
    files.write_snapshot(df, snap)
    assert files.read_snapshot(spark, snap).collect() == df.collect()


def test_catalog_partitions_are_pruned_and_replaced(spark, scratch):
    rows = spark.createDataFrame([(1, "20260301"), (2, "20260301"), (3, "20260302")], "id BIGINT, day STRING")
    catalog.create_partitioned_table(spark, "t_days", rows, "day", os.path.join(scratch, "t"))
    catalog.overwrite_partitions(rows, "t_days")
    one = catalog.read_partition(spark, "t_days", "day", "20260301")
    assert one.count() == 2
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20260301" in plan
    catalog.overwrite_partitions(rows.where("id = 1"), "t_days")
    assert sorted(r.id for r in spark.table("t_days").collect()) == [1, 3]


def test_views(spark):
    df = spark.createDataFrame([("Ines", 31), ("Otto", 47)], "name STRING, age INT")
    views.temp_view(df, "v_people", replace=False)
    with pytest.raises(AnalysisException):
        views.temp_view(df, "v_people", replace=False)
    assert views.sql_query(spark, "SELECT name FROM v_people WHERE age < :lim", lim=40).first().name == "Ines"
    qualified = views.global_view(df, "g_people")
    assert spark.newSession().sql(f"SELECT count(*) AS n FROM {qualified}").first().n == 2


def test_user_functions(spark):
    df = spark.range(10).select((F.col("id") + 1).alias("value"), (F.col("id") % 2).alias("shard"))
    doubled = custom.apply_function(lambda s: s * 2, "long")
    assert sorted(r.d for r in df.select(doubled("value").alias("d")).collect()) == [2 * i for i in range(1, 11)]

    def partition_sums(batches):
        total = 0
        for b in batches:
            total += int(b["value"].sum())
        yield pd.DataFrame({"total": [total]})

    sums = custom.map_partitions(df.repartitionByRange(2, "value"), partition_sums, "total long").collect()
    assert sorted(r.total for r in sums) == [15, 40]

    class Summer:
        def start(self, shard):
            return 0

        def add(self, state, batch):
            return state + int(batch["value"].sum())

        def finish(self, shard, state):
            return pd.DataFrame({"shard": [int(shard)], "total": [state]})

    out = custom.map_shards(df, "shard", Summer(), "shard int, total long")
    assert sorted((r.shard, r.total) for r in out.collect()) == [(0, 25), (1, 30)]
    first = custom.pipe_shards(df, "shard", "value", ["head", "-n", "1"], order_by=["value"])
    assert sorted((r.shard, r.value) for r in first.collect()) == [(0, "1"), (1, "2")]
    with pytest.raises(Exception):
        custom.pipe_shards(df, "shard", "value", ["false"]).collect()


def test_user_aggregator_and_table_function(spark):
    class Stats:
        state_fields = ("n", "top")

        def update(self, batch, key):
            g = batch.groupby(key, sort=False)["v"]
            return pd.DataFrame({"n": g.size(), "top": g.max()}).reset_index()

        def merge(self, states, key):
            return states.groupby(key, sort=False).agg(n=("n", "sum"), top=("top", "max")).reset_index()

    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v")).repartition(5)
    got = custom.apply_aggregator(df, "k", Stats(), "k long, n long, top long").collect()
    assert sorted(tuple(r) for r in got) == [(0, 334, 999), (1, 333, 997), (2, 333, 998)]

    class Letters:
        def eval(self, word):
            for i, ch in enumerate(word or ""):
                yield i, ch

    fn = F.udtf(Letters, returnType="pos: int, ch: string")
    words = spark.createDataFrame([(1, "ab"), (2, None), (3, "c")], "id INT, w STRING")
    out = custom.apply_table_function(words, fn, "w", ["id"], ["pos", "ch"]).collect()
    assert sorted(tuple(r) for r in out) == [(1, 0, "a"), (1, 1, "b"), (3, 0, "c")]


def test_pipe_streams_large_output_per_shard(spark):
    df = spark.range(0, 30_000, 1, 3).select((F.col("id") % 2).alias("shard"), F.col("id").cast("string").alias("v"), "id")
    out = custom.pipe_shards(df, "shard", "v", ["cat"], order_by=["id"])
    got = out.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("value").cast("long")).alias("lo"))
    assert sorted(tuple(r) for r in got.collect()) == [(0, 15_000, 0), (1, 15_000, 1)]


def test_shard_function_sees_a_null_shard_once(spark):
    class Count:
        def start(self, shard):
            return 0

        def add(self, state, batch):
            return state + len(batch)

        def finish(self, shard, state):
            return pd.DataFrame({"shard": [None if pd.isna(shard) else int(shard)], "n": [state]})

    df = spark.range(100).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 2).alias("s"))
    out = sorted((r.shard if r.shard is not None else -1, r.n) for r in custom.map_shards(df, "s", Count(), "shard long, n long").collect())
    assert out == [(-1, 34), (0, 33), (1, 33)]


def test_shard_function_may_emit_nothing(spark):
    class Silent:
        def start(self, shard):
            return 0

        def add(self, state, batch):
            return state

        def finish(self, shard, state):
            return pd.DataFrame({"shard": [], "n": []})

    df = spark.range(50).select((F.col("id") % 2).alias("s"))
    assert custom.map_shards(df, "s", Silent(), "shard long, n long").count() == 0
