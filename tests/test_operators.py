"""Golden tests of the generic operators on small inputs built here.

Each input carries ``pos`` (its position from 0) and ``shard`` (the number of
the group it was listed in), the explicit order and sharding the operators
take instead of physical partitions.
"""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType
from quarry.functions.text import java_split, java_trim, split_words
from quarry.operators import aggregate as agg
from quarry.operators import joins, ordering, sampling, sets, transform


def table(spark, schema, shards):
    rows, pos = [], 0
    for shard, items in enumerate(shards):
        for item in items:
            item = item if isinstance(item, tuple) else (item,)
            rows.append((*item, pos, shard))
            pos += 1
    return spark.createDataFrame(rows, f"{schema}, pos BIGINT, shard INT")


@pytest.fixture(scope="module")
def fx(spark):
    return {
        "phrases": table(spark, "value STRING", [["Hello World", "Hello Java", "Java C"]]),
        "greetings": table(spark, "value STRING", [["Hello World"], ["Hello Java"]]),
        "low": table(spark, "value INT", [[1, 2], [3, 4, 5]]),
        "high": table(spark, "value INT", [[6, 7], [8, 9, 10]]),
        "evens": table(spark, "value INT", [[2, 4], [2, 4, 8]]),
        "mixed": table(spark, "value INT", [[1, 2], [2, 9, 5]]),
        "ten": table(spark, "value INT", [[1, 2, 3], [4, 5, 6], [7, 8, 9, 10]]),
        "scores": table(spark, "key STRING, value INT", [[("a", 1), ("a", 2)], [("b", 4), ("c", 6)]]),
        "repeats": table(spark, "key STRING, value INT", [[("a", 1), ("a", 2), ("b", 4)], [("c", 6), ("a", 1), ("a", 1)]]),
        "left": table(spark, "key INT, value INT", [[(3, 1), (4, 2), (2, 4)], [(1, 6), (3, 1), (3, 1)]]),
        "right": table(spark, "key INT, value STRING", [[(3, "a")], [(2, "b"), (5, "c")]]),
        "tags": table(spark, "key INT, value STRING", [[(1, "Java,Scala")], [(2, "Spark,Flink")]]),
        "updates": table(spark, "key INT, value STRING", [[(1, "a")], [(2, "a"), (2, "b")]]),
    }


def as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# Keyed aggregation ------------------------------------------------------------


def test_group_by_key_keeps_input_order_and_duplicates(fx):
    out = agg.split_ordered_list(fx["repeats"], "key", "value", "pos", F.col("pos"))
    assert as_set(out, "key", "values") == [("a", [1, 2, 1, 1]), ("b", [4]), ("c", [6])]


def test_combine_by_shard_prepends_then_concatenates(fx):
    part = F.reverse(agg.ordered_list("value", "pos")).alias("part")
    out = agg.aggregate_by_shard(fx["repeats"], "key", "shard", [part], [agg.concat_in_order("part", "_q_shard").alias("values")])
    assert as_set(out, "key", "values") == [("a", [2, 1, 1, 1]), ("b", [4]), ("c", [6])]


def test_fold_by_key_applies_seed_per_shard(fx):
    part = F.concat(F.lit("x"), agg.ordered_concat(F.col("value").cast("string"), "pos")).alias("part")
    merge = agg.ordered_concat("part", "_q_shard").alias("folded")
    out = agg.aggregate_by_shard(fx["repeats"], "key", "shard", [part], [merge])
    assert as_set(out, "key", "folded") == [("a", "x12x11"), ("b", "x4"), ("c", "x6")]
    out = agg.fold_by_key_max_sum(fx["left"], "key", "value", "shard", 1)
    assert as_set(out, "key", "total") == [(1, 6), (2, 4), (3, 2), (4, 2)]
    out = agg.aggregate_by_shard(fx["right"], "key", "shard", [part], [merge])
    assert as_set(out, "key", "folded") == [(2, "xb"), (3, "xa"), (5, "xc")]


def test_joined_strings_follow_the_order(fx):
    out = agg.split_ordered_concat(fx["repeats"], "key", F.col("value").cast("string"), "pos", F.col("pos"))
    assert as_set(out, "key", "joined") == [("a", "1211"), ("b", "4"), ("c", "6")]


def test_counts_by_key_and_value(fx):
    assert as_set(agg.count_by_key(fx["updates"], "key"), "key", "cnt") == [(1, 1), (2, 2)]
    assert as_set(agg.count_by_value(fx["mixed"].select("value")), "value", "cnt") == [(1, 1), (2, 2), (5, 1), (9, 1)]
    assert len(agg.count_by_value(fx["updates"].select("key", "value")).collect()) == 3


def test_last_by_key(fx):
    out = agg.last_by_key(fx["updates"], "key", "pos", ["value"])
    assert as_set(out, "key", "value") == [(1, "a"), (2, "b")]


# Global aggregation -------------------------------------------------------------


def test_global_aggregates(fx):
    m = fx["mixed"]
    assert agg.is_empty(m).first().is_empty is False
    assert agg.is_empty(m.where("value > 100")).first().is_empty is True


def test_fold_applies_the_seed_per_shard_and_once_more(fx):
    m = fx["mixed"]
    assert agg.fold_all(m, "value", "shard", 2, 1).first().total == 22
    # an empty shard still contributes its seed
    assert agg.fold_all(m, "value", "shard", 4, 1).first().total == 19 + 5


def test_ordered_list(fx):
    assert fx["mixed"].agg(F.reverse(agg.ordered_list("value", "pos")).alias("l")).first().l == [5, 9, 2, 2, 1]


def test_estimates_cover_the_truth(spark):
    rows = spark.range(200_000).withColumn("cat", (F.col("id") % 3).cast("string"))
    sampled = sampling.sample_bernoulli(rows, "id", 0.05, 7)
    est = agg.count_approx(sampled, 0.05, 0.99).first()
    assert est.low <= 200_000 <= est.high and est.confidence == 0.99
    for r in agg.count_by_value_approx(sampled, "cat", 0.05, 0.99).collect():
        assert abs(r.estimate - 200_000 / 3) <= 4 * math.sqrt(200_000 / 3 * 0.95 / 0.05)
    d = agg.count_distinct_approx(rows, "cat", 0.05, with_exact=True).first()
    assert d.exact == 3 and abs(d.estimate - 3) <= 1


# Joins ---------------------------------------------------------------------------


def pairs(df):
    return sorted((r["key"], r["lv"], r["rv"]) for r in df.collect())


@pytest.fixture(scope="module")
def sides(fx):
    a = fx["left"].select("key", F.col("value").alias("lv"))
    b = fx["right"].select(F.col("key").alias("rkey"), F.col("value").alias("rv"))
    return a, b


def test_inner_join(sides):
    a, b = sides
    assert pairs(joins.join_inner(a, b, "key", "rkey")) == [(2, 4, "b"), (3, 1, "a"), (3, 1, "a"), (3, 1, "a")]


def test_outer_joins(sides):
    a, b = sides
    inner = [(2, 4, "b"), (3, 1, "a"), (3, 1, "a"), (3, 1, "a")]
    assert pairs(joins.join_left(a, b, "key", "rkey")) == sorted(inner + [(1, 6, None), (4, 2, None)])
    right = joins.join_right(a, b, "key", "rkey").withColumn("key", F.coalesce("key", "rkey"))
    assert pairs(right) == sorted(inner + [(5, None, "c")])
    full = joins.join_full(a, b, "key", "rkey", key_out="k").withColumn("key", F.col("k"))
    assert pairs(full) == sorted(inner + [(1, 6, None), (4, 2, None), (5, None, "c")])


def test_outer_joins_keep_null_keys_unmatched(spark):
    a = spark.createDataFrame([(None, 1), (None, 2), (7, 3)], "key INT, lv INT")
    b = spark.createDataFrame([(None, "n"), (7, "s")], "rkey INT, rv STRING")
    assert sorted(r.lv for r in joins.join_left(a, b, "key", "rkey").collect()) == [1, 2, 3]
    assert [r.rv for r in joins.join_left(a, b, "key", "rkey").where("lv < 3").collect()] == [None, None]
    assert joins.join_full(a, b, "key", "rkey").count() == 4
    assert joins.join_inner(a, b, "key", "rkey", null_safe=True).count() == 3


def test_cogroup(fx):
    out = joins.cogroup(fx["left"], fx["right"], "key", "key", "value", "value")
    got = sorted((r.key, r.left_values, r.right_values) for r in out.collect())
    assert got == [(1, [6], []), (2, [4], ["b"]), (3, [1, 1, 1], ["a"]), (4, [2], []), (5, [], ["c"])]


def test_cartesian(fx):
    out = joins.cartesian(fx["low"].select("value"), fx["high"].select(F.col("value").alias("h")), broadcast_max_rows=10)
    assert out.count() == 25


def test_zip_rows(fx):
    a = fx["low"].select("pos", F.col("value").alias("a"))
    b = fx["high"].select(F.col("pos").alias("p"), F.col("value").alias("b"))
    assert as_set(joins.zip_rows(a, b, ["pos"], ["p"]), "a", "b") == [(1, 6), (2, 7), (3, 8), (4, 9), (5, 10)]
    with pytest.raises(Exception, match="different sizes"):
        joins.zip_rows(a, b.where("b > 6"), ["pos"], ["p"]).collect()
    with pytest.raises(Exception, match="different sizes"):
        joins.zip_rows(a, b.where("b > 100"), ["pos"], ["p"]).collect()


def test_zip_shards_stops_at_the_shorter_shard(fx):
    a = fx["low"].select("shard", "pos", F.col("value").alias("a"))
    b = fx["high"].where("value <> 10").select("shard", F.col("pos").alias("p"), F.col("value").alias("b"))
    got = as_set(joins.zip_shards(a, b, "shard", ["pos"], ["p"]), "shard", "a", "b")
    assert got == [(0, 1, 6), (0, 2, 7), (1, 3, 8), (1, 4, 9)]


# Positions, order and sampling ------------------------------------------------------------


def test_with_index_and_unique_id(fx):
    assert as_set(ordering.with_index(fx["low"], ["pos"]), "value", "idx") == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]
    out = ordering.with_unique_id(fx["low"], "shard", 2, ["pos"])
    assert as_set(out, "value", "uid") == [(1, 0), (2, 2), (3, 1), (4, 3), (5, 5)]


def test_with_index_is_gap_free_on_many_ranges(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = ordering.with_index(df, ["k"], ranges=16)
    assert all(r.k == r.idx for r in out.collect())
    grouped = ordering.with_index(df.withColumn("g", F.col("k") % 3), ["k"], partition_by="g", total_col="n")
    for r in grouped.collect():
        assert r.idx == r.k // 3 and r.n in (1666, 1667)


def test_assign_batches_puts_extra_rows_last(fx):
    out = ordering.assign_batches(fx["ten"], ["pos"], 3)
    sizes = sorted(agg.count_by_key(out, "batch").collect())
    assert [r.cnt for r in sizes] == [3, 3, 4]


def test_first_rows_and_top_k(fx):
    m = fx["mixed"]
    assert [r.value for r in ordering.first_rows(m, ["pos"], 1).collect()] == [1]
    assert [r.value for r in ordering.first_rows(m, ["pos"], 2).collect()] == [1, 2]
    assert sorted(r.value for r in ordering.bottom_k(m, "value", 4).collect()) == [1, 2, 2, 5]
    assert sorted(r.value for r in ordering.top_k(m, "value", 3).collect()) == [2, 5, 9]


def u_of(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_samples_follow_the_key_hash(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    got = sorted(r.k for r in sampling.sample_bernoulli(df, "k", 0.1, 42).collect())
    assert got == [k for k in range(2000) if u_of(42, k) < 0.1]
    cdf, p, total = [], math.exp(-1.5), 0.0
    for j in range(40):
        total += p
        cdf.append(total)
        p *= 1.5 / (j + 1)
    copies = {k: sum(1 for c in cdf if c <= u_of(42, k)) for k in range(2000)}
    got = agg.count_by_key(sampling.sample_poisson(df, "k", 1.5, 42), "k").collect()
    assert {r.k: r.cnt for r in got} == {k: c for k, c in copies.items() if c}
    exact = sampling.sample_exact(df.union(df), "k", 25, 42).collect()
    assert [r.k for r in exact] == sorted(range(2000), key=lambda k: (u_of(42, k), k))[:25]


def test_sample_with_replacement_has_exactly_n_rows(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    out = sampling.sample_with_replacement(df, ["k"], 200, 3)
    assert out.count() == 200 and out.select("draw").distinct().count() == 200


# Sets -------------------------------------------------------------------------------


def test_set_operations(fx):
    low, evens = (fx[n].select("value") for n in ("low", "evens"))
    assert sorted(r.value for r in sets.intersection(low, evens).collect()) == [2, 4]
    assert sorted(r.value for r in sets.subtract(low, evens).collect()) == [1, 3, 5]


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "value INT")
    b = spark.createDataFrame([(2,), (None,)], "value INT")
    assert sorted(r.value for r in sets.subtract(a, b).collect()) == [1, 1]


# Row-wise operators and functions --------------------------------------------------------


def test_first_matching_case(fx):
    cases = transform.match_cases(fx["low"], [(F.col("value") == 1, F.lit("one")), (F.lit(True), F.lit("other"))], "v")
    assert sorted(r.v for r in cases.collect()) == ["one"] + ["other"] * 4


def test_rename_is_positional_and_conform_is_by_name(spark):
    people = spark.createDataFrame([(19, "Michael")], "age BIGINT, name STRING")
    renamed = transform.rename_columns(people, "name", "age").first()
    assert (renamed.name, renamed.age) == (19, "Michael")
    assert transform.rename_columns(people).columns == ["age", "name"]
    schema = StructType([StructField("name", StringType()), StructField("age", DecimalType(38, 0))])
    bound = transform.conform_schema(people, schema)
    assert bound.columns == ["name", "age"] and int(bound.first().age) == 19


def test_fields_and_maps(spark):
    df = spark.createDataFrame([("Ines", 31)], "name STRING, age INT")
    assert df.select(transform.row_to_map(["name", "age"]).alias("m")).first().m == {"name": "Ines", "age": "31"}


def test_string_rules(spark):
    df = spark.createDataFrame(
        [("a,b,,",), ("",), (",,,",), (",x",), ("no comma",), ("\t x \u0001",)], "s STRING"
    )
    got = [r.parts for r in df.select(java_split("s", ",").alias("parts")).collect()]
    assert got == [["a", "b"], [""], [], ["", "x"], ["no comma"], ["\t x \u0001"]]
    assert df.select(java_trim("s").alias("t")).collect()[5].t == "x"
    lines = spark.createDataFrame([("",), ("   ",), ("a  b",), (" a\r",), ("x y  ",)], "value STRING")
    got = [r.w for r in lines.select(split_words("value").alias("w")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["x", "y"]]


def test_zip_shards_then_a_function_per_shard(fx):
    a = fx["low"].select("shard", "pos", F.col("value").alias("a"))
    b = fx["high"].select("shard", F.col("pos").alias("p"), F.col("value").alias("b"))
    paired = joins.zip_shards(a, b, "shard", ["pos"], ["p"]).withColumn(
        "joined", F.concat_ws("_", F.col("a").cast("string"), F.col("b").cast("string"))
    )
    out = paired.groupBy("shard").agg(F.reverse(agg.ordered_list("joined", "k")).alias("parts"))
    assert as_set(out, "shard", "parts") == [(0, ["2_7", "1_6"]), (1, ["5_10", "4_9", "3_8"])]


def test_edge_cases(spark):
    import pandas as pd

    from quarry.operators import custom

    s = spark.createDataFrame([(",a,,b,,",), ("",), (",,",), ("\t7 ",)], "s STRING")
    parts = [r.p for r in s.select(java_split("s", ",").alias("p")).collect()]
    assert parts[:3] == [["", "a", "", "b"], [""], []]
    assert s.select(java_trim("s").alias("t")).collect()[3].t == "7"
    assert spark.range(1).select((F.lit(-3) % F.lit(2)).alias("r")).first().r == -1
    one_key = spark.createDataFrame([("k", 2, 0), ("k", None, 1), ("k", 1, 2)], "key STRING, v INT, pos INT")
    assert agg.split_ordered_list(one_key, "key", "v", "pos", F.floor(F.col("pos") / 2)).first()["values"] == [2, None, 1]
    single = spark.createDataFrame([(5, 0)], "v INT, shard INT")
    for rounds in (1, 2, 3, 5):
        assert agg.fold_all(single, "v", "shard", 3, 1, rounds=rounds).first().total == 9
    empty = spark.createDataFrame([], "v INT, pos INT")
    assert ordering.first_rows(empty, ["pos"], 1).count() == 0
    low = spark.createDataFrame([(i,) for i in range(1, 6)], "value INT")
    only_one = transform.match_cases(low, [(F.col("value") == 1, F.lit("one"))], "v")
    assert [r.v for r in only_one.collect()] == ["one"]

    def partition_sum(batches):
        total = 0
        for b in batches:
            total += int(b["id"].sum())
        yield pd.DataFrame({"total": [total]})

    big = spark.range(0, 25_000, 1, 1)
    sums = custom.map_partitions(big, partition_sum, "total long").collect()
    assert [r.total for r in sums] == [sum(range(25_000))]


def test_lists_are_built_in_pieces(spark):
    rows = [("hot", i, i % 7) for i in range(300)] + [("cold", i, i % 3) for i in range(5)] + [(None, 1, 0)]
    df = spark.createDataFrame(rows, "k STRING, v INT, hour INT")
    out = agg.split_ordered_list(df, "k", "v", ["hour", "v"], F.col("hour"), "vs")
    assert {r.k: r.vs for r in out.collect()} == {
        "hot": sorted(range(300), key=lambda i: (i % 7, i)),
        "cold": sorted(range(5), key=lambda i: (i % 3, i)),
        None: [1],
    }


def test_positions_are_exact_beyond_the_range_sample(spark):
    # range boundaries are sampled; only a table well beyond the sample shows whether
    # counts and rows come from one evaluation
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 120_000, 1, 6).select(F.xxhash64("id").alias("k"), (F.col("id") % 3).alias("g"), F.lit("wide").alias("other"))
        rows = ordering.with_index(df, "k", ranges=8).select("k", "idx").collect()
        assert [r.idx for r in sorted(rows, key=lambda r: r.k)] == list(range(120_000))
        grouped = ordering.with_index(df, "k", partition_by="g", total_col="n")
        ends = grouped.groupBy("g").agg(F.min("idx"), F.max("idx"), F.count_distinct("idx"), F.min("n"), F.max("n")).collect()
        assert sorted(tuple(r) for r in ends) == [(g, 0, 39_999, 40_000, 40_000, 40_000) for g in range(3)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
