"""Reports over the push table: category roll-ups, per-device daily activity,
late loading, latency percentiles per release and open rates per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import java_trim, normalize_code
from quarry.plans.pushes import CATEGORIES, norm_sql, pushes
from quarry.sources.tables import read_table


def category_tree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pushes per category of the category table, directly and rolled up
    to parents: (category_code, display_name, parent_code, direct, total).

    Pushes are counted once per push_id under their normalized code.  The
    per-code counts are computed first, so only one row per code meets the
    fixed category table.
    """
    per_code = (
        pushes(spark, folder)
        .select("push_id", normalize_code("category").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    )
    cats = read_table(spark, folder, CATEGORIES).select("category_code", "display_name", "parent_code")
    direct = cats.join(per_code, cats["category_code"] == per_code["code"], "left").select(
        "category_code", "display_name", "parent_code", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("direct")
    )
    children = direct.where(F.col("parent_code").isNotNull()).groupBy(F.col("parent_code").alias("_q_parent")).agg(
        F.sum("direct").alias("_q_children")
    )
    return direct.join(children, direct["category_code"] == children["_q_parent"], "left").select(
        "category_code", "display_name", "parent_code", "direct",
        (F.col("direct") + F.coalesce(F.col("_q_children"), F.lit(0))).cast("bigint").alias("total"),
    )


CATEGORY_TREE_COUNTS_SQL = f"""
WITH n AS (SELECT {norm_sql('category')} AS code, count(DISTINCT push_id) AS n FROM push_events GROUP BY 1),
d AS (SELECT c.category_code, c.display_name, c.parent_code, coalesce(n.n, 0)::BIGINT AS direct
      FROM categories c LEFT JOIN n ON n.code = c.category_code)
SELECT d.category_code, d.display_name, d.parent_code, d.direct,
       (d.direct + coalesce((SELECT sum(k.direct) FROM d k WHERE k.parent_code = d.category_code), 0))::BIGINT AS total
FROM d
"""


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and push day: rows (copies included), distinct pushes and
    distinct opened pushes.  Every output row is one (device, day), so even the
    busiest device's rows stay small."""
    src = pushes(spark, folder).select("device_id", F.to_date("push_ts").alias("day"), "push_id", "opened")
    per_push = src.groupBy("device_id", "day", "push_id").agg(
        F.count(F.lit(1)).alias("_q_rows"), F.bool_or(F.col("opened")).alias("_q_opened")
    )
    return per_push.groupBy("device_id", "day").agg(
        F.sum("_q_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("pushes"),
        F.count(F.when(F.col("_q_opened"), 1)).cast("bigint").alias("opened"),
    )


DEVICE_DAILY_ACTIVITY_SQL = """
SELECT device_id, push_ts::DATE AS day, count(*)::BIGINT AS rows, count(DISTINCT push_id)::BIGINT AS pushes,
       count(DISTINCT CASE WHEN opened THEN push_id END)::BIGINT AS opened
FROM push_events GROUP BY 1, 2
"""


def late_push_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day of push_ts: distinct pushes, those loaded on a later day,
    and their share.  Copies share their load day, so each push is counted once
    after a first aggregation on (day, push_id)."""
    src = pushes(spark, folder).select(
        F.to_date("push_ts").alias("push_day"),
        "push_id",
        (F.try_to_date("partition_date", "yyyyMMdd") > F.to_date("push_ts")).alias("_q_late"),
    )
    per_push = src.groupBy("push_day", "push_id").agg(F.bool_or("_q_late").alias("_q_late"))
    return per_push.groupBy("push_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("pushes"),
        F.count(F.when(F.col("_q_late"), 1)).cast("bigint").alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("pushes"))


LATE_PUSH_SHARE_SQL = """
SELECT push_ts::DATE AS push_day, count(DISTINCT push_id)::BIGINT AS pushes,
       count(DISTINCT CASE WHEN strptime(partition_date, '%Y%m%d')::DATE > push_ts::DATE THEN push_id END)::BIGINT AS late,
       count(DISTINCT CASE WHEN strptime(partition_date, '%Y%m%d')::DATE > push_ts::DATE THEN push_id END)::DOUBLE
         / count(DISTINCT push_id) AS late_share
FROM push_events GROUP BY 1
"""


def app_version_latency(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Delivery latency per app version and platform (trimmed, lower-cased):
    rows with a known latency and its approximate 50th, 90th and 99th
    percentiles, to spot slow releases.

    The percentiles come from a fixed-size sketch per group, combined on the
    map side, so a version with most of the traffic costs no more memory than
    a rare one; each is a value of the group whose rank is within
    rows / ``accuracy`` of the exact one.  The -1 sentinels are left out.
    """
    src = pushes(spark, folder).where(F.col("latency_ms") >= 0).select(
        "app_version", F.lower(java_trim("platform")).alias("platform"), "latency_ms"
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return src.groupBy("app_version", "platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q_p")
    ).select(
        "app_version", "platform", "rows",
        F.col("_q_p")[0].alias("p50"), F.col("_q_p")[1].alias("p90"), F.col("_q_p")[2].alias("p99"),
    )


def open_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of day of push_ts (0-23): distinct pushes, opened pushes, pushes
    with a known open flag and the open rate among those, to choose send times.
    Each push counts once; its copies are combined before the shuffle."""
    per_push = pushes(spark, folder).select(F.hour("push_ts").alias("hour"), "push_id", "opened").distinct()
    return per_push.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("pushes"),
        F.count(F.when(F.col("opened"), 1)).cast("bigint").alias("opened"),
        F.count("opened").cast("bigint").alias("known"),
    ).withColumn("open_rate", F.when(F.col("known") > 0, F.col("opened") / F.col("known")))


OPEN_RATE_BY_HOUR_SQL = """
WITH p AS (SELECT DISTINCT hour(push_ts) AS hour, push_id, opened FROM push_events)
SELECT hour::INTEGER AS hour, count(*)::BIGINT AS pushes, count(*) FILTER (WHERE opened)::BIGINT AS opened,
       count(opened)::BIGINT AS known,
       CASE WHEN count(opened) = 0 THEN NULL ELSE (count(*) FILTER (WHERE opened))::DOUBLE / count(opened) END AS open_rate
FROM p GROUP BY 1
"""
