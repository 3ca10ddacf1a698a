"""People over time: every version of a person, their state when a push was sent,
how many people pushes reach, and erasing the pushes of deleted people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.operators.upsert import is_delete
from quarry.plans.people import CHANGE_FIELDS, people, updates
from quarry.plans.people_changes import latest_person_change
from quarry.plans.pushes import PUSH_COLUMNS, pushes
from quarry.sources import catalog
from quarry.sources.tables import new_folder


def in_order() -> WindowSpec:
    return Window.partitionBy("person_id").orderBy("valid_from", "update_id")


def states(spark: SparkSession, folder: str) -> DataFrame:
    """A person's state after each of their changes, all fields null after a delete.

    The row of the people table comes first, with a null valid_from and
    update_id.  A field holds its last given value since the last delete.
    """
    base = people(spark, folder).select(
        "person_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("long").alias("update_id"), F.lit(False).alias("gone"), *CHANGE_FIELDS
    )
    gone = F.coalesce(is_delete("op"), F.lit(False))
    changes = updates(spark, folder).select(
        "person_id", F.col("changed_at").cast("timestamp_ntz").alias("valid_from"), "update_id", gone.alias("gone"), *CHANGE_FIELDS
    )
    rows = base.unionByName(changes).withColumn("life", F.count_if("gone").over(in_order()))
    life = Window.partitionBy("person_id", "life").orderBy("valid_from", "update_id")
    return rows.withColumns({f: F.last(F.when(~F.col("gone"), F.col(f)), ignorenulls=True).over(life) for f in CHANGE_FIELDS})


def versions(spark: SparkSession, folder: str) -> DataFrame:
    """A person's state from each of their change times on, deleted states included;
    changes with one changed_at make one version."""
    after = F.lead(F.struct("valid_from")).over(in_order())
    final = after.isNull() | ~after["valid_from"].eqNullSafe(F.col("valid_from"))
    rows = states(spark, folder).withColumns({"final": final, "valid_to": after["valid_from"]}).where("final")
    return rows.select("person_id", "valid_from", "valid_to", "gone", *CHANGE_FIELDS)


def people_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version of a person with the time span in which it held; none
    for spans in which the person was deleted."""
    return versions(spark, folder).where("not gone").drop("gone")


STATES_WITH = """
WITH e AS (
  SELECT person_id, NULL::TIMESTAMP AS t, NULL::BIGINT AS u, false AS gone, name, age, city, state, interests FROM people
  UNION ALL
  SELECT person_id, changed_at, update_id, coalesce(lower(regexp_replace(op, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'delete', false),
         name, age, city, state, interests FROM person_updates),
l AS (SELECT *, count(*) FILTER (WHERE gone) OVER (PARTITION BY person_id ORDER BY t NULLS FIRST, u NULLS FIRST) AS life FROM e),
s AS (
  SELECT person_id, t, u, gone, life,
         last_value(CASE WHEN NOT gone THEN name END IGNORE NULLS) OVER w AS name,
         last_value(CASE WHEN NOT gone THEN age END IGNORE NULLS) OVER w AS age,
         last_value(CASE WHEN NOT gone THEN city END IGNORE NULLS) OVER w AS city,
         last_value(CASE WHEN NOT gone THEN state END IGNORE NULLS) OVER w AS state,
         last_value(CASE WHEN NOT gone THEN interests END IGNORE NULLS) OVER w AS interests
  FROM l WINDOW w AS (PARTITION BY person_id, life ORDER BY t NULLS FIRST, u NULLS FIRST)),
v AS (
  SELECT * EXCLUDE (u), lead(t) OVER (PARTITION BY person_id ORDER BY t NULLS FIRST) AS until
  FROM (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY person_id, t ORDER BY u DESC NULLS LAST) = 1))
"""
STATES_SQL = STATES_WITH + "SELECT person_id, t AS valid_from, u AS update_id, gone, name, age, city, state, interests, life FROM s"
PEOPLE_HISTORY_SQL = STATES_WITH + "SELECT person_id, t AS valid_from, until AS valid_to, name, age, city, state, interests FROM v WHERE NOT gone"


def person_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that a change really altered:
    (person_id, update_id, pos, field, old_value, new_value).

    ``pos`` is the change's position among all changes of the person, from 0, so
    changes that altered nothing leave gaps."""
    before = F.lag(F.struct(*CHANGE_FIELDS)).over(in_order())
    pos = F.count("update_id").over(in_order()) - 1
    changes = states(spark, folder).withColumns({"before": before, "pos": pos}).where("update_id is not null")
    values = [F.struct(F.lit(f).alias("field"), F.col(f"before.{f}").cast("string").alias("old_value"), F.col(f).cast("string").alias("new_value")) for f in CHANGE_FIELDS]
    return changes.select("person_id", "update_id", "pos", F.inline(F.array(*values))).where("not (old_value <=> new_value)")


PERSON_CHANGE_AUDIT_SQL = STATES_WITH + f"""
, b AS (SELECT person_id, u, count(u) OVER w - 1 AS pos, {", ".join(f"{f}::VARCHAR AS new_{f}, lag({f}::VARCHAR) OVER w AS old_{f}" for f in CHANGE_FIELDS)}
        FROM s WINDOW w AS (PARTITION BY person_id ORDER BY t NULLS FIRST, u NULLS FIRST))
{" UNION ALL ".join(f"SELECT person_id, u AS update_id, pos, '{f}' AS field, old_{f} AS old_value, new_{f} AS new_value FROM b WHERE u IS NOT NULL AND old_{f} IS DISTINCT FROM new_{f}" for f in CHANGE_FIELDS)}
"""


def push_recipient_as_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Each push's recipient as they were when it was sent:
    (push_id, person_id, present, age, city, state).

    Pushes and versions of a person pass by once in time order, a version before
    the pushes of the same moment, and each push takes the last version seen."""
    sent = pushes(spark, folder).where("user_id is not null").select("push_id", F.col("user_id").alias("person_id"), F.col("push_ts").alias("at"))
    sent = sent.dropDuplicates(["push_id"])
    known = versions(spark, folder).select(
        "person_id", F.col("valid_from").alias("at"), F.struct((~F.col("gone")).alias("present"), "age", "city", "state").alias("version")
    )
    passing = Window.partitionBy("person_id").orderBy("at", F.col("push_id").isNotNull())
    latest = F.last("version", ignorenulls=True).over(passing)
    rows = known.unionByName(sent, allowMissingColumns=True).withColumn("latest", latest).where("push_id is not null")
    present = F.coalesce("latest.present", F.lit(False))
    return rows.select("push_id", "person_id", present.alias("present"), *[F.when(present, F.col(f"latest.{f}")).alias(f) for f in ("age", "city", "state")])


PUSH_RECIPIENT_AS_SENT_SQL = STATES_WITH + """
SELECT p.push_id, p.user_id AS person_id, coalesce(NOT v.gone, false) AS present,
       CASE WHEN NOT v.gone THEN v.age END AS age, CASE WHEN NOT v.gone THEN v.city END AS city, CASE WHEN NOT v.gone THEN v.state END AS state
FROM (SELECT DISTINCT push_id, user_id, push_ts FROM push_events WHERE user_id IS NOT NULL) p
LEFT JOIN v ON v.person_id = p.user_id AND (v.t IS NULL OR v.t <= p.push_ts) AND (v.until IS NULL OR p.push_ts < v.until)
"""


def push_reach_by_state(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """People per state and the share that got any push, by SQL straight on files
    saved under ``target``: (state, people, reached, reach)."""
    target = target or new_folder(spark, "push-reach")
    people(spark, folder).select("person_id", "state").write.mode("error").parquet(f"{target}/people")
    pushes(spark, folder).select("user_id").write.mode("error").parquet(f"{target}/pushes")
    return spark.sql(f"""
        SELECT state, count(*) AS people, count(user_id) AS reached, count(user_id) / count(*) AS reach
        FROM parquet.`{target}/people` LEFT JOIN (SELECT DISTINCT user_id FROM parquet.`{target}/pushes`) ON user_id = person_id
        GROUP BY state""")


PUSH_REACH_BY_STATE_SQL = """
SELECT state, count(*)::BIGINT AS people, count(user_id)::BIGINT AS reached, count(user_id)::DOUBLE / count(*) AS reach
FROM people LEFT JOIN (SELECT DISTINCT user_id FROM push_events) ON user_id = person_id GROUP BY state
"""


def erase_deleted_people(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Remove the pushes of people whose last change is a delete from ``table``, which
    is partitioned by partition_date, and return what it then holds.

    Only days that hold such pushes are rewritten.  A second run finds none."""
    deleted = latest_person_change(spark, folder).where(is_delete("op")).select(F.col("person_id").alias("user_id"))
    rows = spark.table(table)
    # one value per day of the table
    days = [r[0] for r in rows.join(deleted, "user_id", "left_semi").select("partition_date").distinct().collect()]
    if days:
        left = rows.where(F.col("partition_date").isin(days)).join(deleted, "user_id", "left_anti").select(rows.columns)
        catalog.replace_partitions(left, table, "partition_date", days)
    return spark.table(table).select(*PUSH_COLUMNS)


ERASE_DELETED_PEOPLE_SQL = """
SELECT * FROM push_events WHERE user_id IS NULL OR user_id NOT IN (
  SELECT person_id FROM person_updates GROUP BY person_id
  HAVING lower(regexp_replace(arg_max(op, (changed_at, update_id)), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'delete')
"""
