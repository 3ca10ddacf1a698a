"""Pairs by nearness, stored summaries, weighted draws and bucketed tables
against plain Python; the rows are made up for the tests."""

from __future__ import annotations

import datetime
import hashlib
import itertools
import math
import os
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import epoch_micros
from quarry.operators.intervals import pairs_within
from quarry.operators.sampling import sample_weighted
from quarry.operators.summaries import heavy_values, rolling_distinct, store_distinct_sketches
from quarry.plans import push_devices, push_people
from quarry.sources import catalog
from quarry.sources.tables import new_folder
from tests.test_plans import plan


@pytest.mark.parametrize("span", [0, 1, 7])
def test_pairs_within(spark, span):
    rng = random.Random(span)
    rows = [(rng.choice([1, 2, None]), i, rng.choice([None, *range(-30, 60)])) for i in range(300)] + [(3, 1000 + i, i // 2) for i in range(200)]
    got = pairs_within(spark.createDataFrame(rows, "k int, id long, at long").repartition(5), "k", "at", "id", span)
    wanted = Counter()
    for (k, i, a), (l, j, b) in itertools.combinations([r for r in rows if None not in r], 2):
        if k == l and abs(a - b) <= span:
            (a, i), (b, j) = sorted([(a, i), (b, j)])
            wanted[k, i, j, b - a] += 1
    assert Counter(tuple(r) for r in got.collect()) == wanted
    assert "CartesianProduct" not in plan(got) and "BroadcastNestedLoopJoin" not in plan(got)


def test_epoch_micros_ignore_the_time_zone(spark):
    times = [datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime.datetime(2026, 3, 29, 2, 30, 0, 1), datetime.datetime(2026, 3, 29, 3, 30)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # where 2:30 did not exist that day
    try:
        got = [r.m for r in spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(epoch_micros("t").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1) for t in times]


@pytest.mark.parametrize("order", ["random", "sorted", "heavy last"])
def test_heavy_values_keep_their_bounds(spark, order):
    rng = random.Random(3)
    rows = [f"v{int(rng.paretovariate(0.7)) % 5_000}" for _ in range(30_000)] + ["hot"] * 9_000 + [None] * 500
    if order == "random":
        rng.shuffle(rows)
    elif order == "sorted":
        rows.sort(key=str)
    true, n = Counter(rows), len(rows)
    df = spark.createDataFrame([(r, 1) for r in rows], "v string, value int")
    for share, error in ((0.01, 0.002), (0.05, 0.05)):
        found = {r.value: (r.low, r.high) for r in heavy_values(df, "v", share, error).collect()}
        assert all(low <= true[v] <= high and high - low <= error * n and true[v] >= (share - error) * n for v, (low, high) in found.items())
        assert {v for v, c in true.items() if v and c >= share * n} <= found.keys()
    assert heavy_values(df.limit(0), "v", 0.1, 0.1).count() == 0


def test_sketches_of_some_days_leave_others(spark):
    path, days = new_folder(spark, "sketches"), [datetime.date(2026, 1, 1) + datetime.timedelta(d) for d in (0, 1, 5, 40)]
    rows = [(d, f"u{(i * 7 + k * 900) % 4_000}") for k, d in enumerate(days) for i in range(3_000)]
    df = spark.createDataFrame(rows, "day date, who string")
    store_distinct_sketches(df.where(F.col("day") != days[1]), "day", "who", path, 0.05)
    kept = {f for f in os.listdir(path.removeprefix("file:")) if f.startswith("day=")}
    store_distinct_sketches(df.where(F.col("day") == days[1]), "day", "who", path, 0.05)
    assert kept < set(os.listdir(path.removeprefix("file:")))
    got = {r.day: (r.one, r.week) for r in rolling_distinct(spark.read.parquet(path), "day", {"one": 1, "week": 7}).collect()}
    assert got.keys() == set(days)
    for day, estimates in got.items():
        for span, estimate in zip((1, 7), estimates, strict=True):
            true = len({w for d, w in rows if 0 <= (day - d).days < span})
            assert abs(estimate - true) <= 0.05 * true


def test_stored_devices_against_the_pushes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [(r.push_ts.date(), r.device_id, r.opened) for r in spark.read.parquet(f"{folder}/push_events.parquet").collect()]
    opened = {(d, i) for d, i, o in rows if o}
    got = {r.day: (r.daily, r.weekly, r.monthly) for r in push_devices.rolling_active_devices(spark, folder).collect()}
    assert got.keys() == {d for d, _ in opened}
    for day, estimates in got.items():
        for span, estimate in zip((1, 7, 28), estimates, strict=True):
            true = len({i for d, i in opened if 0 <= (day - d).days < span})
            assert abs(estimate - true) <= max(1, 0.05 * true)
    true = Counter(i for _, i, _ in rows)
    found = {r.device_id: (r.low, r.high) for r in push_devices.heaviest_devices(spark, folder).collect()}
    assert {d for d, c in true.items() if c >= 0.001 * len(rows)} <= found.keys()
    assert all(low <= true[d] <= high <= low + 0.0002 * len(rows) for d, (low, high) in found.items())


def test_weighted_draws_follow_the_weights(spark):
    weights = {f"k{i}": 1 + 9 * (i % 2) for i in range(400)}
    df = spark.createDataFrame(list(weights.items()), "k string, w int")
    first = {}
    for seed in range(20):
        drawn = sample_weighted(df.repartition(seed + 1), "k", "w", 40, seed).collect()
        assert len({r.k for r in drawn}) == 40
        first[seed] = [r.k for r in drawn]
        u = (int(hashlib.md5(f"{seed}:{drawn[0].k}".encode()).hexdigest()[:8], 16) + 1) / 2**32
        assert math.isclose(drawn[0].draw_key, -math.log(u) / drawn[0].w)
    heavy = sum(weights[k] == 10 for keys in first.values() for k in keys) / 800
    assert 0.83 < heavy < 0.95  # ten in eleven at first, fewer once heavy ones are drawn
    assert [r.k for r in sample_weighted(df, "k", "w", 40, 3).collect()] == first[3]
    assert sample_weighted(df, "k", "w", 1_000, 3).count() == 400


def test_bucketed_tables_join_without_moving_rows(spark):
    rows = spark.range(1_000).select((F.col("id") % 90).alias("person_id"), F.lit(True).alias("opened"), F.lit(None).cast("timestamp_ntz").alias("push_ts"))
    people = spark.range(100).select(F.col("id").alias("person_id"))
    stored = [catalog.create_bucketed_table(df, f"t_{uuid.uuid4().hex[:12]}", "person_id", 8, new_folder(spark, "buckets")) for df in (people, rows)]
    joined = push_people.stored_engagement(*stored)
    assert "Exchange" not in plan(joined) and "SortMergeJoin" in plan(joined)
    assert {(r.person_id, r.pushes) for r in joined.collect()} == {(i, 0 if i >= 90 else 12 if i < 10 else 11) for i in range(100)}
