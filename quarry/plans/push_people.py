"""Pushes joined with the people they were sent to, and co-grouped with the
changes those people received.

Rows without a user never enter a join shuffle: ~40% of pushes are anonymous,
and a null key would otherwise send all of them to one reducer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import epoch_micros
from quarry.operators import joins
from quarry.operators.intervals import pairs_within
from quarry.operators.ordering import with_index
from quarry.plans.pushes import PEOPLE, UPDATES, pushes
from quarry.sources import catalog
from quarry.sources.tables import new_folder, read_table


def _join_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    p = pushes(spark, folder).select("push_id", "user_id")
    people = read_table(spark, folder, PEOPLE).select("person_id", "name")
    return p, people


def push_people_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each push row paired with the person it was sent to."""
    p, people = _join_inputs(spark, folder)
    return joins.join_inner(p, people, "user_id", "person_id").select("push_id", "person_id", "name")


def push_people_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every push row, with its person when there is one."""
    p, people = _join_inputs(spark, folder)
    return joins.join_left(p, people, "user_id", "person_id").select("push_id", "person_id", "name")


def push_people_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every person, with each push sent to them (people without pushes once, push_id null)."""
    p, people = _join_inputs(spark, folder)
    return joins.join_right(p, people, "user_id", "person_id").select("push_id", "person_id", "name")


def push_people_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs, unmatched push rows (person_id = their user_id) and people without pushes."""
    p, people = _join_inputs(spark, folder)
    return joins.join_full(p, people, "user_id", "person_id", key_out="_q_key").select(
        "push_id", F.col("_q_key").alias("person_id"), "name"
    )


PUSH_PEOPLE_INNER_JOIN_SQL = "SELECT p.push_id, q.person_id, q.name FROM push_events p JOIN people q ON p.user_id = q.person_id"
PUSH_PEOPLE_LEFT_JOIN_SQL = "SELECT p.push_id, q.person_id, q.name FROM push_events p LEFT JOIN people q ON p.user_id = q.person_id"
PUSH_PEOPLE_RIGHT_JOIN_SQL = "SELECT p.push_id, q.person_id, q.name FROM push_events p RIGHT JOIN people q ON p.user_id = q.person_id"
PUSH_PEOPLE_FULL_JOIN_SQL = (
    "SELECT p.push_id, coalesce(q.person_id, p.user_id) AS person_id, q.name FROM push_events p FULL JOIN people q ON p.user_id = q.person_id"
)


def person_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per person id, all push ids sent and all update ids received (ascending;
    an empty list for a missing side).  Pushes without a user are left out."""
    p = pushes(spark, folder).where(F.col("user_id").isNotNull()).select("user_id", "push_id")
    u = read_table(spark, folder, UPDATES).select("person_id", "update_id")
    return joins.cogroup(p, u, "user_id", "person_id", "push_id", "update_id", "person_id", "push_ids", "update_ids", 1 << 16)


PERSON_COGROUP_SQL = """
WITH a AS (SELECT user_id AS k, list(push_id ORDER BY push_id) AS l FROM push_events WHERE user_id IS NOT NULL GROUP BY 1),
b AS (SELECT person_id AS k, list(update_id ORDER BY update_id) AS l FROM person_updates GROUP BY 1)
SELECT coalesce(a.k, b.k) AS person_id, coalesce(a.l, []::BIGINT[]) AS push_ids, coalesce(b.l, []::BIGINT[]) AS update_ids
FROM a FULL JOIN b ON a.k = b.k
"""


def close_push_pairs(spark: SparkSession, folder: str, span_minutes: int = 10) -> DataFrame:
    """Pairs of pushes that reached one person within the span, on whatever device:
    (user_id, first_push, second_push, gap_us)."""
    sent = pushes(spark, folder).where("user_id is not null").select("user_id", "push_id", epoch_micros("push_ts").alias("at")).dropDuplicates(["push_id"])
    pairs = pairs_within(sent, "user_id", "at", "push_id", span_minutes * 60_000_000)
    return pairs.withColumnsRenamed({"first": "first_push", "second": "second_push", "gap": "gap_us"})


def close_push_pairs_sql(span_minutes: int = 10) -> str:
    return f"""
WITH p AS (SELECT DISTINCT user_id, push_id, push_ts FROM push_events WHERE user_id IS NOT NULL)
SELECT a.user_id, a.push_id AS first_push, b.push_id AS second_push, epoch_us(b.push_ts) - epoch_us(a.push_ts) AS gap_us
FROM p a JOIN p b ON a.user_id = b.user_id AND (a.push_ts, a.push_id) < (b.push_ts, b.push_id)
WHERE b.push_ts - a.push_ts <= INTERVAL {int(span_minutes)} MINUTE
"""


CLOSE_PUSH_PAIRS_SQL = close_push_pairs_sql()


def stored_engagement(people: DataFrame, sent: DataFrame) -> DataFrame:
    """Pushes, opened ones and the last opened one of every person, from tables stored by person_id."""
    totals = sent.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("pushes"), F.count_if("opened").alias("opened"), F.max(F.when(F.col("opened"), F.col("push_ts"))).alias("last_opened")
    )
    # merging in place: a broadcast would move one side to every task
    return people.join(totals.hint("merge"), "person_id", "left").fillna(0, ["pushes", "opened"])


def person_engagement(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """People ranked within their state by the pushes they opened:
    (person_id, state, pos, pushes, opened, last_opened).

    People and pushes are first stored in ``buckets`` by person (by default as
    many as a shuffle has partitions), where later reports can join them too."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = pushes(spark, folder).where("user_id is not null").select("push_id", F.col("user_id").alias("person_id"), "opened", "push_ts")
    stored = [
        catalog.create_bucketed_table(df, f"{name}_{uuid.uuid4().hex[:12]}", "person_id", buckets, new_folder(spark, name))
        for name, df in (("people_by_person", read_table(spark, folder, PEOPLE).select("person_id", "state")), ("pushes_by_person", sent.dropDuplicates(["push_id"])))
    ]
    ranked = with_index(stored_engagement(*stored), [F.desc("opened"), F.desc("pushes"), "person_id"], "pos", partition_by="state")
    return ranked.select("person_id", "state", "pos", "pushes", "opened", "last_opened")


PERSON_ENGAGEMENT_SQL = """
WITH p AS (SELECT DISTINCT push_id, user_id, opened, push_ts FROM push_events),
t AS (SELECT person_id, any_value(state) AS state, count(push_id)::BIGINT AS pushes, count(*) FILTER (WHERE opened)::BIGINT AS opened,
             max(push_ts) FILTER (WHERE opened) AS last_opened
      FROM people LEFT JOIN p ON user_id = person_id GROUP BY person_id)
SELECT person_id, state, (row_number() OVER (PARTITION BY state ORDER BY opened DESC, pushes DESC, person_id) - 1)::BIGINT AS pos, pushes, opened, last_opened FROM t
"""
