"""The person change feed (``person_updates``): merged into the people table
at once, day by day with written rounds, or kept as per-person trails and
last changes.

All merges share one change summary per person built from ``max``/``max_by``
aggregates (see ``quarry.operators.upsert``), so a few people with most of the
changes are combined on the map side like any other key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregate as agg
from quarry.operators import upsert
from quarry.plans.people import CHANGE_FIELDS, CHANGE_ORDER, PEOPLE_COLUMNS, people, updates
from quarry.sources.tables import new_folder


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """People after applying person changes in (changed_at, update_id) order."""
    return upsert.upsert(current, changes, "person_id", CHANGE_FIELDS, CHANGE_ORDER).select(*PEOPLE_COLUMNS)


def people_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the change feed into the people table, write the merged table to a
    new folder and read it back.  Rerunning with the same feed writes the same
    table; an existing ``target`` is never replaced."""
    target = target or new_folder(spark, "people-merged")
    merged = apply_changes(people(spark, folder), updates(spark, folder))
    merged.write.mode("error").parquet(target)
    return spark.read.parquet(target)


PEOPLE_UPSERT_SQL = """
WITH c AS (
  SELECT *, lower(regexp_replace(op, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'delete' AS del,
         row_number() OVER (PARTITION BY person_id ORDER BY changed_at, update_id) AS r
  FROM person_updates),
s AS (
  SELECT person_id AS k, max(r) FILTER (WHERE del) AS last_del, max(r) AS last, arg_max(del, r) AS last_is_del,
         arg_max(changed_at, r) AS last_time,
         max(r) FILTER (WHERE name IS NOT NULL) AS o_name, arg_max(name, r) FILTER (WHERE name IS NOT NULL) AS v_name,
         max(r) FILTER (WHERE age IS NOT NULL) AS o_age, arg_max(age, r) FILTER (WHERE age IS NOT NULL) AS v_age,
         max(r) FILTER (WHERE city IS NOT NULL) AS o_city, arg_max(city, r) FILTER (WHERE city IS NOT NULL) AS v_city,
         max(r) FILTER (WHERE state IS NOT NULL) AS o_state, arg_max(state, r) FILTER (WHERE state IS NOT NULL) AS v_state,
         max(r) FILTER (WHERE interests IS NOT NULL) AS o_interests,
         arg_max(interests, r) FILTER (WHERE interests IS NOT NULL) AS v_interests
  FROM c GROUP BY person_id)
SELECT coalesce(p.person_id, s.k) AS person_id,
  CASE WHEN o_name > coalesce(last_del, 0) THEN v_name WHEN last_del IS NULL THEN p.name END AS name,
  CASE WHEN o_age > coalesce(last_del, 0) THEN v_age WHEN last_del IS NULL THEN p.age END AS age,
  CASE WHEN o_city > coalesce(last_del, 0) THEN v_city WHEN last_del IS NULL THEN p.city END AS city,
  CASE WHEN o_state > coalesce(last_del, 0) THEN v_state WHEN last_del IS NULL THEN p.state END AS state,
  CASE WHEN o_interests > coalesce(last_del, 0) THEN v_interests WHEN last_del IS NULL THEN p.interests END AS interests,
  CASE WHEN s.k IS NULL THEN p.updated_at ELSE last_time END AS updated_at
FROM people p FULL JOIN s ON p.person_id = s.k
WHERE s.k IS NULL OR NOT last_is_del
"""


def daily_people_upsert_checkpointed(
    spark: SparkSession, folder: str, state_dir: str | None = None, max_rounds: int | None = None
) -> DataFrame:
    """Apply the change feed one calendar day of changed_at at a time.

    Each round's table is written under ``state_dir`` (on the shared checkpoint
    storage), which cuts the lineage, and a progress row is appended after it.
    Started again with the same ``state_dir``, the job resumes at the first day
    that is new or has other changes than when it was applied, and redoes the
    days behind it.  Days are applied in time order, so the final table equals
    the one-shot merge.  ``max_rounds`` bounds the rounds
    run by one call (a scheduled run can then stop and resume later).
    """
    state_dir = state_dir or new_folder(spark, "people-daily")
    progress_path = f"{state_dir}/progress"
    # the feed is laid out by day once per run, so each round reads only its
    # own day's changes instead of scanning the whole feed again
    by_day = f"{state_dir}/changes-{uuid.uuid4().hex}"
    updates(spark, folder).withColumn("_q_day", F.date_format("changed_at", "yyyy-MM-dd")).write.mode(
        "error"
    ).partitionBy("_q_day").parquet(by_day)
    changes = spark.read.parquet(by_day).withColumn("_q_day", F.col("_q_day").cast("string"))
    days = [tuple(r) for r in changes.groupBy("_q_day").agg(F.count(F.lit(1))).orderBy("_q_day").collect()]
    try:
        done = {(r["base"], r["day"], r["changes"]): r["path"] for r in spark.read.parquet(progress_path).collect()}
    except AnalysisException:
        done = {}
    # a round counts only on top of the table it was built on
    path, finished = "", 0
    while finished < len(days) and (path, *days[finished]) in done:
        path, finished = done[(path, *days[finished])], finished + 1
    current = spark.read.parquet(path) if path else people(spark, folder)
    for day, n in days[finished:][:max_rounds]:
        day_changes = changes.where(F.col("_q_day") == F.lit(day)).drop("_q_day")
        # a fresh folder per attempt: a round cut short by a stop is simply redone
        base, path = path, f"{state_dir}/round={day}/attempt={uuid.uuid4().hex}"
        apply_changes(current, day_changes).write.mode("error").parquet(path)
        current = spark.read.parquet(path)
        row = spark.createDataFrame([(base, day, n, path)], "base string, day string, changes long, path string")
        row.write.mode("append").parquet(progress_path)
    return current.select(*PEOPLE_COLUMNS)


DAILY_PEOPLE_UPSERT_CHECKPOINTED_SQL = PEOPLE_UPSERT_SQL


def latest_person_change(spark: SparkSession, folder: str) -> DataFrame:
    """The last change of each person in (changed_at, update_id) order."""
    return agg.last_by_key(updates(spark, folder), "person_id", CHANGE_ORDER, ["update_id", "op", "changed_at"])


LATEST_PERSON_CHANGE_SQL = """
SELECT person_id, update_id, op, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, update_id DESC) AS r FROM person_updates)
WHERE r = 1
"""


def change_letter():
    return F.when(upsert.is_delete("op"), F.lit("d")).otherwise(F.lit("u"))


def person_change_trail(spark: SparkSession, folder: str, seed: str = "x") -> DataFrame:
    """Seed, then one letter per change ('d' delete, 'u' otherwise) in change order.

    A few people get most changes, so trails are built per day and joined in day order."""
    src = updates(spark, folder).select("person_id", "changed_at", "update_id", change_letter().alias("letter"))
    trail = agg.split_ordered_concat(src, "person_id", "letter", ["changed_at", "update_id"], F.to_date("changed_at"), "_q_trail")
    return trail.select("person_id", F.concat(F.lit(seed), F.col("_q_trail")).alias("trail"))


LETTER_SQL = "CASE WHEN lower(regexp_replace(op, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'delete' THEN 'd' ELSE 'u' END"
PERSON_CHANGE_TRAIL_SQL = (
    f"SELECT person_id, 'x' || string_agg({LETTER_SQL}, '' ORDER BY changed_at, update_id) AS trail FROM person_updates GROUP BY 1"
)


def person_change_trail_by_shard(spark: SparkSession, folder: str, seed: str = "x", shards: int = 4) -> DataFrame:
    """Per (person, shard = update_id mod 4): seed then letters in update_id order;
    the parts concatenated in shard order."""
    src = updates(spark, folder).select(
        "person_id", F.pmod("update_id", F.lit(shards)).alias("_q_shard"), "update_id", change_letter().alias("letter")
    )
    parts = agg.split_ordered_concat(src, ["person_id", "_q_shard"], "letter", "update_id", agg.id_range("update_id"), "_q_part")
    seeded = parts.select("person_id", "_q_shard", F.concat(F.lit(seed), F.col("_q_part")).alias("_q_part"))
    return seeded.groupBy("person_id").agg(agg.ordered_concat("_q_part", "_q_shard").alias("trail"))


PERSON_CHANGE_TRAIL_BY_SHARD_SQL = f"""
SELECT person_id, string_agg(part, '' ORDER BY shard) AS trail FROM (
  SELECT person_id, update_id % 4 AS shard, 'x' || string_agg({LETTER_SQL}, '' ORDER BY update_id) AS part
  FROM person_updates GROUP BY 1, 2)
GROUP BY person_id
"""
