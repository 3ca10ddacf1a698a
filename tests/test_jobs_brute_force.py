"""Jobs checked against plain-Python versions, exact round trips, restarts
and tolerances, where SQL cannot state the result."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
import regex
from pyspark.sql import functions as F

from quarry.plans import people, people_changes, push_order, push_reports, push_user_code, pushes
from quarry.sources.tables import read_table
from quarry.streaming import incremental
from tests.oracle import assert_same_rows, normalized_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def simulate_upserts(spark, folder):
    state = {r.person_id: r.asDict() for r in read_table(spark, folder, "people").collect()}
    changes = sorted(read_table(spark, folder, "person_updates").collect(), key=lambda c: (c.changed_at, c.update_id))
    for c in changes:
        op = c.op.strip("".join(chr(i) for i in range(33))).lower()
        if op == "delete":
            state.pop(c.person_id, None)
            continue
        row = state.get(c.person_id, {"person_id": c.person_id, "name": None, "age": None, "city": None,
                                      "state": None, "interests": None, "updated_at": None})
        for f in people.CHANGE_FIELDS:
            if c[f] is not None:
                row[f] = c[f]
        row["updated_at"] = c.changed_at
        state[c.person_id] = row
    return [tuple(r[c] for c in people.PEOPLE_COLUMNS) for r in state.values()]


def test_upsert_matches_sequential_replay(spark, folder):
    got = people_changes.people_upsert(spark, folder).select(*people.PEOPLE_COLUMNS).collect()
    assert normalized_rows(got) == normalized_rows(simulate_upserts(spark, folder))


def test_daily_upsert_resumes_and_equals_one_shot(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    state_dir = tempfile.mkdtemp(prefix="quarry-daily-")
    people_changes.daily_people_upsert_checkpointed(spark, folder, state_dir, max_rounds=3)
    done = spark.read.parquet(f"{state_dir}/progress").count()
    assert done == 3
    final = people_changes.daily_people_upsert_checkpointed(spark, folder, state_dir)
    assert spark.read.parquet(f"{state_dir}/progress").count() > done
    assert normalized_rows(final.collect()) == normalized_rows(simulate_upserts(spark, folder))


def _two_waves(spark, df, key, run):
    source = tempfile.mkdtemp(prefix="quarry-src-")
    state = tempfile.mkdtemp(prefix="quarry-state-")
    wave = F.pmod(F.xxhash64(key), F.lit(4))
    df.where(wave < 2).withColumn("w", wave).write.mode("append").partitionBy("w").parquet(source)
    run(source, state)
    df.where(wave >= 2).withColumn("w", wave).write.mode("append").partitionBy("w").parquet(source)
    out = run(source, state)
    # a third run with nothing new changes nothing
    again = run(source, state)
    assert normalized_rows(out.collect()) == normalized_rows(again.collect())
    return out


def test_streaming_daily_pushes_ignore_copies_across_batches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, folder, "push_events")
    doubled = rows.unionByName(rows).withColumn("k", F.monotonically_increasing_id())
    out = _two_waves(spark, doubled, "k", lambda s, st: incremental.run_daily_push_counts(spark, s, st, files_per_batch=1))
    expected = {r.partition_date: r.pushes for r in pushes.daily_push_counts(spark, folder).collect()}
    assert {r.partition_date: r.pushes for r in out.collect()} == expected


@pytest.mark.parametrize("merge_every", [1, 3, 20])
def test_streaming_sessions_read_few_updates(spark, data_root, monkeypatch, merge_every):
    monkeypatch.setattr(incremental, "MERGE_EVERY", merge_every)
    folder = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, folder, "push_events")
    doubled = rows.unionByName(rows).repartition(9).withColumn("k", F.monotonically_increasing_id())
    states = []

    def run(source, state):
        states.append(state)
        return incremental.run_device_sessions(spark, source, state, files_per_batch=1, state_partitions=3)

    assert_same_rows(_two_waves(spark, doubled, "k", run), folder, incremental.DEVICE_SESSIONS_SQL)
    files = incremental.device_sessions(30).saved(spark, states[0]).inputFiles()
    assert len({os.path.dirname(f) for f in files}) <= merge_every
    # a batch that was replayed after a crash has two folders, of which one counts
    log = spark.read.parquet(f"{states[0]}/log").orderBy(F.desc("batch"), F.desc("merged")).first()
    again = spark.read.parquet(f"{states[0]}/updates/{log.folder}")
    incremental.save_updates(again, states[0], log.batch, log.merged)
    assert_same_rows(incremental.device_sessions(30).current(spark, states[0]), folder, incremental.DEVICE_SESSIONS_SQL)


def test_streams_without_input(spark):
    source, state = tempfile.mkdtemp(prefix="quarry-src-"), tempfile.mkdtemp(prefix="quarry-state-")
    assert incremental.run_word_count(spark, source, state).count() == 0


def test_streaming_people_changes_in_any_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    base = read_table(spark, folder, "people")
    changes = read_table(spark, folder, "person_updates")
    out = _two_waves(
        spark, changes, "update_id", lambda s, st: incremental.run_people_changes(spark, base, s, st, files_per_batch=1)
    )
    assert normalized_rows(out.collect()) == normalized_rows(simulate_upserts(spark, folder))


def test_distinct_devices_estimate_within_tolerance(spark, folder):
    r = push_order.distinct_devices_approx(spark, folder).first()
    assert abs(r.estimate - r.exact) <= 3 * 0.05 * r.exact


def test_partition_level_jobs_cover_every_row(spark, folder):
    total = read_table(spark, folder, "push_events").count()
    latency = read_table(spark, folder, "push_events").agg(F.sum("latency_ms")).first()[0]
    profile = pushes.partition_profile(spark, folder).collect()
    assert sum(r.rows for r in profile) == total and len(profile) == profile[0].partitions
    sums = push_user_code.partition_latency_sums(spark, folder).collect()
    assert sum(r.rows for r in sums) == total and sum(r.total or 0 for r in sums) == latency


def test_export_sends_every_row_once(spark, folder, tmp_path):
    sink = str(tmp_path / "sink")
    manifest = push_user_code.export_push_partitions(spark, folder, sink).collect()
    rows = spark.read.parquet(f"{folder}/push_events.parquet")
    assert sum(r.rows for r in manifest) == rows.count() and len({r.partition for r in manifest}) == len(manifest)
    sent = spark.read.json(sink)
    assert sorted(r.push_id for r in sent.select("push_id").collect()) == sorted(r.push_id for r in rows.select("push_id").collect())


def test_layout_jobs_keep_rows(spark, folder):
    n = read_table(spark, folder, "people").count()
    even = people.repartition_people_even(spark, folder, 16)
    assert even.rdd.getNumPartitions() == 16 and even.count() == n
    assert people.coalesce_people(spark, folder, 2).rdd.getNumPartitions() <= 2
    by_device = pushes.partition_pushes_by_device(spark, folder, 64)
    assert by_device.rdd.getNumPartitions() == 64
    spread = by_device.select("device_id", F.spark_partition_id().alias("p")).distinct().groupBy("device_id").count()
    assert spread.where("count > 1").count() == 0


def test_global_view_is_dropped_and_cache_released(spark, folder):
    out = people.global_view_state_counts(spark, folder, view="people_check")
    assert out.count() > 0
    assert not spark.catalog.tableExists("global_temp.people_check")
    cleaned = people.cache_people(spark, folder)
    assert not cleaned.storageLevel.useMemory and not cleaned.storageLevel.useDisk


def test_estimates_within_the_stated_error(spark, folder):
    n = read_table(spark, folder, "push_events").count()
    r = push_order.push_count_approx(spark, folder).first()
    assert abs(r.estimate - n) <= 4 * math.sqrt(n * 0.99 / 0.01)


def test_warehouse_day_count_reads_one_partition(spark, data_root):
    import io
    import uuid
    from contextlib import redirect_stdout

    from quarry.sources import catalog

    folder = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, folder, "push_events")
    table = f"warehouse_{uuid.uuid4().hex[:8]}"
    catalog.create_partitioned_table(spark, table, rows, "partition_date", tempfile.mkdtemp(prefix="quarry-wh-"))
    catalog.overwrite_partitions(rows, table)
    out = pushes.warehouse_date_count(spark, table)
    assert_same_rows(out, folder, pushes.WAREHOUSE_DATE_COUNT_SQL)
    buf = io.StringIO()
    with redirect_stdout(buf):
        out.explain()
    assert "PartitionFilters: [isnotnull(partition_date" in buf.getvalue() and "20260315" in buf.getvalue()
    loaded = pushes.load_push_partitioned(spark, folder, table=f"{table}_dedup", days=["20260310"])
    again = pushes.load_push_partitioned(spark, folder, table=f"{table}_dedup", days=["20260310"])
    assert loaded.count() == again.count() == rows.where("partition_date = '20260310'").select("push_id").distinct().count()


def test_latency_percentiles_are_close_in_rank(spark, folder):
    import bisect

    from quarry.functions.text import java_trim

    rows = read_table(spark, folder, "push_events").where("latency_ms >= 0").select(
        "app_version", F.lower(java_trim("platform")).alias("platform"), "latency_ms"
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.app_version, r.platform), []).append(r.latency_ms)
    out = push_reports.app_version_latency(spark, folder, accuracy=10_000).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.app_version, r.platform)])
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = q * len(values)
            assert lo - 1 - len(values) / 10_000 <= target <= hi + 1 + len(values) / 10_000
