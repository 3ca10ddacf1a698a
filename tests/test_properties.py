"""Property tests: keyed operators agree with Spark's own pair-RDD operators on
generated inputs, and order- or shard-aware operators give the same answer
whatever the physical partitioning of their input."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import aggregate as agg
from quarry.operators import joins, ordering, sampling, sets

pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(-3, 3)), max_size=25)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def ordered(rows):
    return sorted(rows, key=repr)


def frame(spark, rows, key="k", value="v"):
    return spark.createDataFrame(rows, f"{key} INT, {value} INT")


@SETTINGS
@given(left=pairs, right=pairs)
def test_null_safe_join_and_cogroup_match_pair_rdds(spark, left, right):
    sc = spark.sparkContext
    a, b = frame(spark, left), frame(spark, right, "rk", "rv")
    got = ordered((r.k, r.v, r.rv) for r in joins.join_inner(a, b, "k", "rk", null_safe=True).collect())
    want = ordered((k, v, w) for k, (v, w) in sc.parallelize(left, 2).join(sc.parallelize(right, 3)).collect())
    assert got == want
    grouped = joins.cogroup(frame(spark, left), frame(spark, right), "k", "k", "v", "v").collect()
    got = ordered((r.key, r.left_values, r.right_values) for r in grouped)
    rdd = sc.parallelize(left, 2).cogroup(sc.parallelize(right, 3)).collect()
    want = ordered((k, sorted(x), sorted(y)) for k, (x, y) in rdd)
    assert got == want


@SETTINGS
@given(left=pairs, right=pairs)
def test_set_operations_match_rdds(spark, left, right):
    sc = spark.sparkContext
    a, b = frame(spark, left), frame(spark, right)
    rl, rr = sc.parallelize(left, 2), sc.parallelize(right, 3)
    assert ordered(tuple(r) for r in sets.subtract(a, b).collect()) == ordered(rl.subtract(rr).collect())
    assert ordered(tuple(r) for r in sets.intersection(a, b).collect()) == ordered(rl.intersection(rr).collect())


@SETTINGS
@given(rows=pairs)
def test_keyed_aggregation_matches_rdds(spark, rows):
    sc = spark.sparkContext
    df = frame(spark, rows)
    got = {r.k: r.cnt for r in agg.count_by_key(df, "k").collect()}
    assert got == dict(Counter(k for k, _ in rows))
    got = {(r.k, r.v): r.cnt for r in agg.count_by_value(df).collect()}
    assert got == dict(sc.parallelize(rows, 2).countByValue())


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_results_do_not_depend_on_partitioning(spark, parts):
    base = spark.range(200).select(
        F.col("id").alias("pos"), (F.col("id") % 7).alias("key"), ((F.col("id") * 37) % 11).alias("v"),
        (F.col("id") % 4).alias("shard"),
    )
    df = base.repartition(parts)
    idx = {r.pos: r.idx for r in ordering.with_index(df, ["pos"]).collect()}
    assert idx == {p: p for p in range(200)}
    batches = Counter(r.batch for r in ordering.assign_batches(df, ["pos"], 6).collect())
    assert sorted(batches.values()) == [33, 33, 33, 33, 34, 34]
    joined = lambda rows: agg.split_ordered_concat(rows, "key", F.col("v").cast("string"), "pos", agg.id_range("pos", 16), sep="x")
    folded, expected = joined(df), joined(base.coalesce(1))
    assert sorted(folded.collect()) == sorted(expected.collect())
    sampled = sorted(r.pos for r in sampling.sample_bernoulli(df, "pos", 0.3, 5).collect())
    assert sampled == sorted(r.pos for r in sampling.sample_bernoulli(base, "pos", 0.3, 5).collect())
    uid = ordering.with_unique_id(df, "shard", 4, ["pos"]).collect()
    assert sorted(r.uid for r in uid) == sorted((p // 4) * 4 + p % 4 for p in range(200))
