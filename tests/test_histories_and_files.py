"""Jobs that rewrite tables or read files, run more than once, and keyword scores.

Rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import os
import uuid

import pytest
import regex
from pyspark.sql import functions as F

from quarry.plans import people_changes, people_history, pushes
from quarry.sources import catalog
from tests.oracle import normalized_rows


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_reloading_a_day_that_became_empty(spark, folder, tmp_path):
    rows = spark.read.parquet(f"{folder}/push_events.parquet")
    days = [r[0] for r in rows.select("partition_date").distinct().orderBy("partition_date").limit(2).collect()]
    table, place = f"push_reload_{uuid.uuid4().hex[:8]}", str(tmp_path / "table")
    pushes.load_push_partitioned(spark, folder, table, place)
    everything = spark.table(table).count()
    gone = spark.table(table).where(F.col("partition_date") == days[0]).count()
    rows.where(F.col("partition_date") != days[0]).write.parquet(str(tmp_path / "later" / "push_events.parquet"))
    after = pushes.load_push_partitioned(spark, str(tmp_path / "later"), table, place, days)
    assert gone > 0 and after.count() == everything - gone
    assert catalog.read_partition(spark, table, "partition_date", days[0]).count() == 0


def test_erasing_twice_changes_nothing(spark, folder, tmp_path):
    rows = spark.read.parquet(f"{folder}/push_events.parquet")
    changes = spark.read.parquet(f"{folder}/person_updates.parquet")
    one_day = rows.where("user_id is not null").orderBy("partition_date", "push_id").first()
    back, away = one_day.user_id, rows.where(F.col("user_id") != one_day.user_id).orderBy(F.desc("push_id")).first().user_id
    late = F.lit("2100-01-01").cast(changes.schema["changed_at"].dataType)
    again = [(10**9, away, " DELETE"), (10**9 + 1, back, "delete"), (10**9 + 2, back, "upsert")]
    added = spark.createDataFrame(again, "update_id long, person_id long, op string").withColumn("changed_at", late)
    changes.unionByName(added, allowMissingColumns=True).write.parquet(str(tmp_path / "in" / "person_updates.parquet"))
    rows.write.parquet(str(tmp_path / "in" / "push_events.parquet"))
    table = f"push_erase_{uuid.uuid4().hex[:8]}"
    catalog.create_partitioned_table(spark, table, rows, "partition_date", str(tmp_path / "table"))
    catalog.overwrite_partitions(rows, table)
    list_files = lambda: {str(p) for p in (tmp_path / "table").rglob("part-*.parquet")}
    before, seen = list_files(), []
    for _ in range(2):
        left = {tuple(r) for r in people_history.erase_deleted_people(spark, str(tmp_path / "in"), table).select("push_id", "user_id").collect()}
        assert away not in {u for _, u in left} and back in {u for _, u in left}
        assert len(left) >= rows.select("push_id").distinct().count() - rows.where(F.col("user_id") == away).count()
        seen.append(list_files())
    assert before != seen[0] == seen[1] and before & seen[0]


def test_daily_merge_notices_an_earlier_day(spark, folder, tmp_path):
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    changes = spark.read.parquet(f"{folder}/person_updates.parquet")
    spark.read.parquet(f"{folder}/people.parquet").write.parquet(str(tables / "people.parquet"))
    first = changes.agg(F.min("changed_at")).first()[0].date()
    recent = changes.where(F.col("changed_at") >= F.lit(first + datetime.timedelta(days=25)).cast("timestamp"))
    recent.write.parquet(str(tables / "person_updates.parquet"))
    people_changes.daily_people_upsert_checkpointed(spark, str(tables), state)
    early = changes.where(F.to_date("changed_at") == F.lit(first))
    early.write.mode("append").parquet(str(tables / "person_updates.parquet"))
    again = people_changes.daily_people_upsert_checkpointed(spark, str(tables), state)
    whole = people_changes.people_upsert(spark, str(tables))
    assert normalized_rows(again.collect()) == normalized_rows(whole.collect())
