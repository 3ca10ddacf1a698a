"""Stored tiles, lines converted by a program, and the audit of changes, against plain Python."""

from __future__ import annotations

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.operators.custom import convert_by_command
from quarry.operators.tiles import look_up, tiles_with
from quarry.plans.people_history import person_change_audit
from quarry.plans.push_layout import cluster_pushes_by_device_and_time
from quarry.sources.tables import new_folder


def test_lookups_by_device_and_by_day_read_few_files(spark, data_root):
    folder, target = os.path.join(data_root, "sf0.01"), new_folder(spark, "tiles")
    rows = spark.read.parquet(f"{folder}/push_events.parquet")
    stored = cluster_pushes_by_device_and_time(spark, folder, target=target).collect()
    key = lambda r: (r.push_id, r.device_id, r.push_ts)
    assert Counter(map(key, stored)) == Counter(map(key, rows.collect()))
    sizes, bounds = Counter(r.file_no for r in stored), defaultdict(list)
    assert sizes.keys() == set(range(64)) and max(sizes.values()) <= 2 * len(stored) / 64
    for r in stored:
        bounds[r.file_no].append((r.device_id, r.push_ts.date()))
    edges = [tuple((min(v), max(v)) for v in zip(*b, strict=True)) for b in bounds.values()]
    for i in (0, 1):
        values = {(r.device_id, r.push_ts.date())[i] for r in stored}
        assert sum(e[i][0] <= v <= e[i][1] for e in edges for v in values) / len(values) <= 64 / 3
    device, day = stored[0].device_id, datetime.datetime.combine(stored[0].push_ts.date(), datetime.time())
    end = day + datetime.timedelta(days=1, microseconds=-1)
    for column, low, high in (("device_id", device, device), ("push_ts", day, end)):
        found = look_up(spark, target, column, low, high)
        assert found.count() == sum(low <= r[column] <= high for r in stored)
        assert {r.file_no for r in found.select("file_no").distinct().collect()} <= set(tiles_with(spark, target, column, low, high))


@pytest.mark.parametrize("n", [1, 3, 10])
def test_few_files_and_no_rows(spark, data_root, n, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("push_id"), F.lit("d").alias("device_id"), F.lit(datetime.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("push_ts"))
    for name, df in (("some", rows), ("none", rows.limit(0))):
        df.write.parquet(str(tmp_path / name / "push_events.parquet"))
        got = cluster_pushes_by_device_and_time(spark, str(tmp_path / name), n).collect()
        assert len(got) == df.count() and all(0 <= r.file_no < n for r in got)


def test_program_answers_stay_with_their_lines(spark):
    texts = ["", " a b ", "é ß z\r", "x" * 100_000, None, "tab\t"] * 50
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, value string").repartition(3)
    got = {r.line_id: r.answer for r in convert_by_command(df, "value", ("tr", "a-z", "A-Z")).collect()}
    upper = {ord(c): c.upper() for c in "abcdefghijklmnopqrstuvwxyz"}
    assert got == {i: (t or "").translate(upper) for i, t in enumerate(texts)}
    for bad in (("head", "-n", "3"), ("sh", "-c", "cat; exit 3"), ("sed", "p")):
        with pytest.raises(PySparkException):
            convert_by_command(df, "value", bad).collect()


def test_change_audit(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fields = ["name", "age", "city", "state", "interests"]
    state = {r.person_id: {f: r[f] for f in fields} for r in spark.read.parquet(f"{folder}/people.parquet").collect()}
    changes = sorted(spark.read.parquet(f"{folder}/person_updates.parquet").collect(), key=lambda r: (r.changed_at, r.update_id))
    wanted, seen = set(), Counter()
    nothing = dict.fromkeys(fields)
    for c in changes:
        old = state.get(c.person_id, nothing)
        gone = c.op.strip().lower() == "delete"
        new = nothing if gone else {f: old[f] if c[f] is None else c[f] for f in fields}
        text = lambda v: None if v is None else str(v)
        wanted |= {(c.person_id, c.update_id, seen[c.person_id], f, text(old[f]), text(new[f])) for f in fields if old[f] != new[f]}
        state[c.person_id] = new
        seen[c.person_id] += 1
    assert {tuple(r) for r in person_change_audit(spark, folder).collect()} == wanted
