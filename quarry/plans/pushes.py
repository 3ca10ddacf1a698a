"""Jobs over the device push warehouse table (``push_events``): keyed and
global aggregates, copies and late loads, day-level set operations, layout
and the partitioned warehouse table.  Ordered views and samples live in
``push_order``, user code in ``push_user_code``, joins with people in
``push_people`` and reports in ``push_reports``.

Facts the plans rely on: rows equal in push_id are copies of one another
(re-deliveries); one device carries a large share of all rows; ~40% of rows
have no user; categories arrive in mixed case with padding.  Aggregations
therefore rely on map-side partial aggregation, joins keep null keys out of
the shuffle, and the hot device is never collected into one task's memory
unless the result itself is one row for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json import json_string, json_whole_number, parse_json_object
from quarry.functions.text import java_trim, normalize_code
from quarry.operators import aggregate as agg
from quarry.operators import joins, layout
from quarry.operators.transform import match_cases
from quarry.sources import catalog
from quarry.sources.tables import new_folder, read_table, spread

PUSHES = "push_events"
PEOPLE = "people"
UPDATES = "person_updates"
CATEGORIES = "categories"
PUSH_COLUMNS = [
    "push_id", "device_id", "user_id", "category", "platform", "app_version",
    "push_ts", "partition_date", "latency_ms", "opened", "payload",
]


def pushes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PUSHES)


# DuckDB expression: trim characters up to U+0020, lower-case, empty -> null
def norm_sql(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '')"


def hash_sql(key: str, seed: int) -> str:
    """DuckDB twin of ``uniform_hash``."""
    return f"(('0x' || substr(md5('{int(seed)}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


# Keyed and global aggregates ---------------------------------------------------


def latency_sum_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of latency per normalized category (null category is its own group)."""
    src = pushes(spark, folder).select(normalize_code("category").alias("category"), "latency_ms")
    return src.groupBy("category").agg(F.sum("latency_ms").cast("bigint").alias("total"))


LATENCY_SUM_BY_CATEGORY_SQL = f"SELECT {norm_sql('category')} AS category, sum(latency_ms)::BIGINT AS total FROM push_events GROUP BY 1"


def device_push_lists(spark: SparkSession, folder: str) -> DataFrame:
    """All push ids of each device in (push_ts, push_id) order, duplicates kept.

    Each device's pushes are sorted per hour of push_ts and the hours are
    concatenated, so many tasks share the busiest device's sorting.  Its final
    row still holds the whole list, as the result requires.
    """
    src = pushes(spark, folder).select("device_id", "push_id", "push_ts")
    return agg.split_ordered_list(src, "device_id", "push_id", ["push_ts", "push_id"], F.date_trunc("hour", "push_ts"), "push_ids")


DEVICE_PUSH_LISTS_SQL = "SELECT device_id, list(push_id ORDER BY push_ts, push_id) AS push_ids FROM push_events GROUP BY device_id"


def category_max_latency_by_shard(spark: SparkSession, folder: str, seed: int = 0, shards: int = 4) -> DataFrame:
    """Per category: the larger of seed and the largest latency in each shard
    (push_id mod 4), summed over the shards holding the category."""
    src = pushes(spark, folder).where(F.col("latency_ms").isNotNull()).select(
        normalize_code("category").alias("category"), "push_id", "latency_ms"
    )
    return agg.fold_by_key_max_sum(src, "category", "latency_ms", F.pmod("push_id", F.lit(shards)), seed)


def category_max_latency_by_shard_sql(seed: int = 0, shards: int = 4) -> str:
    return (
        f"SELECT category, sum(m)::BIGINT AS total FROM (SELECT {norm_sql('category')} AS category, push_id % {shards} AS s, "
        f"greatest({seed}, max(latency_ms)) AS m FROM push_events WHERE latency_ms IS NOT NULL GROUP BY 1, 2) GROUP BY category"
    )


CATEGORY_MAX_LATENCY_BY_SHARD_SQL = category_max_latency_by_shard_sql()


def push_day_is_empty(spark: SparkSession, folder: str, day: str = "20260404") -> DataFrame:
    """Whether no row has partition_date = day: (day, is_empty).  Reads at most one row."""
    rows = pushes(spark, folder).where(F.col("partition_date") == F.lit(day))
    return agg.is_empty(rows).select(F.lit(day).alias("day"), "is_empty")


PUSH_DAY_IS_EMPTY_SQL = "SELECT '20260404' AS day, count(*) = 0 AS is_empty FROM push_events WHERE partition_date = '20260404'"


def latency_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Largest, smallest and total latency over all rows (nulls ignored)."""
    return pushes(spark, folder).agg(
        F.max("latency_ms").alias("max_latency"),
        F.min("latency_ms").alias("min_latency"),
        F.sum("latency_ms").cast("bigint").alias("total"),
    )


LATENCY_EXTREMES_SQL = "SELECT max(latency_ms) AS max_latency, min(latency_ms) AS min_latency, sum(latency_ms)::BIGINT AS total FROM push_events"


def latency_fold_by_shard(spark: SparkSession, folder: str, shards: int = 4, seed: int = 1, rounds: int = 1) -> DataFrame:
    """Fold of latencies with the seed in each of ``shards`` shards and once at the merge."""
    src = pushes(spark, folder).where(F.col("latency_ms").isNotNull()).select("push_id", "latency_ms")
    return agg.fold_all(src, "latency_ms", F.pmod("push_id", F.lit(shards)), shards, seed, rounds=rounds)


def latency_fold_sql(shards: int = 4, seed: int = 1) -> str:
    return f"SELECT (coalesce(sum(latency_ms), 0) + {(shards + 1) * seed})::BIGINT AS total FROM push_events"


LATENCY_FOLD_BY_SHARD_SQL = latency_fold_sql()


def latency_tree_aggregate(spark: SparkSession, folder: str, shards: int = 4, seed: int = 1, depth: int = 2) -> DataFrame:
    """The same fold with the shards' results merged in ``depth`` rounds, which never changes the total."""
    return latency_fold_by_shard(spark, folder, shards, seed, depth)


LATENCY_TREE_AGGREGATE_SQL = LATENCY_FOLD_BY_SHARD_SQL


def latency_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    """(sum, count) of non-null latencies in one pass."""
    return pushes(spark, folder).agg(
        F.sum("latency_ms").cast("bigint").alias("total"), F.count("latency_ms").cast("bigint").alias("n")
    )


LATENCY_SUM_COUNT_SQL = "SELECT sum(latency_ms)::BIGINT AS total, count(latency_ms)::BIGINT AS n FROM push_events"


def pushes_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per device, copies included."""
    return agg.count_by_key(pushes(spark, folder).select("device_id"), "device_id")


PUSHES_PER_DEVICE_SQL = "SELECT device_id, count(*)::BIGINT AS cnt FROM push_events GROUP BY device_id"


def category_platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each raw (category, platform) pair occurs."""
    return agg.count_by_value(pushes(spark, folder).select("category", "platform"))


CATEGORY_PLATFORM_COUNTS_SQL = "SELECT category, platform, count(*)::BIGINT AS cnt FROM push_events GROUP BY category, platform"


def daily_push_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct pushes per load day.

    Copies share their load day, so distinct pushes come from a first
    aggregation on (day, push_id) that also counts the copies.
    """
    per_push = pushes(spark, folder).groupBy("partition_date", "push_id").agg(F.count(F.lit(1)).alias("_q_n"))
    return per_push.groupBy("partition_date").agg(
        F.sum("_q_n").cast("bigint").alias("cnt"), F.count(F.lit(1)).cast("bigint").alias("pushes")
    )


DAILY_PUSH_COUNTS_SQL = (
    "SELECT partition_date, count(*)::BIGINT AS cnt, count(DISTINCT push_id)::BIGINT AS pushes FROM push_events GROUP BY 1"
)


def late_push_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pushes per (load day, days between push date and load date)."""
    src = pushes(spark, folder).select(
        "partition_date",
        F.date_diff(F.try_to_date("partition_date", "yyyyMMdd"), F.to_date("push_ts")).cast("int").alias("lag_days"),
        "push_id",
    )
    return src.groupBy("partition_date", "lag_days").agg(F.count_distinct("push_id").cast("bigint").alias("pushes"))


LATE_PUSH_COUNTS_SQL = (
    "SELECT partition_date, datediff('day', push_ts::DATE, strptime(partition_date, '%Y%m%d')::DATE)::INTEGER AS lag_days, "
    "count(DISTINCT push_id)::BIGINT AS pushes FROM push_events GROUP BY 1, 2"
)


def dedupe_push_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row once (all columns compared, nulls equal)."""
    return pushes(spark, folder).distinct()


DEDUPE_PUSH_EVENTS_SQL = "SELECT DISTINCT * FROM push_events"


def category_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pushes, opens, known opens and open rate per known category.

    Pushes are counted once per push_id, and the 28-row category table is
    joined after aggregation, to one row per category code.
    """
    per_push = pushes(spark, folder).select(
        "push_id", normalize_code("category").alias("category_code"), "opened"
    ).distinct()
    stats = per_push.where(F.col("category_code").isNotNull()).groupBy("category_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("pushes"),
        F.count(F.when(F.col("opened"), 1)).cast("bigint").alias("opened"),
        F.count("opened").cast("bigint").alias("known"),
    )
    cats = read_table(spark, folder, CATEGORIES).select("category_code", "display_name")
    return stats.join(cats, "category_code").select(
        "category_code", "display_name", "pushes", "opened", "known",
        F.when(F.col("known") > 0, F.col("opened") / F.col("known")).alias("open_rate"),
    )


CATEGORY_OPEN_RATES_SQL = f"""
WITH p AS (SELECT DISTINCT push_id, {norm_sql('category')} AS code, opened FROM push_events)
SELECT c.category_code, c.display_name, count(*)::BIGINT AS pushes,
       count(*) FILTER (WHERE opened)::BIGINT AS opened, count(opened)::BIGINT AS known,
       CASE WHEN count(opened) = 0 THEN NULL ELSE (count(*) FILTER (WHERE opened))::DOUBLE / count(opened) END AS open_rate
FROM p JOIN categories c ON c.category_code = p.code GROUP BY 1, 2
"""


def category_platform_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every pairing of an active category with a seen platform (trimmed, lower-cased).

    The category table is a fixed list; its size is checked before it is
    broadcast to the platform side.
    """
    cats = read_table(spark, folder, CATEGORIES).where(F.col("active")).select("category_code")
    platforms = (
        pushes(spark, folder).where(F.col("platform").isNotNull())
        .select(F.lower(java_trim("platform")).alias("platform")).distinct()
    )
    return joins.cartesian(platforms, cats, broadcast_max_rows=100_000).select("category_code", "platform")


CATEGORY_PLATFORM_GRID_SQL = (
    "SELECT c.category_code, p.platform FROM categories c, "
    "(SELECT DISTINCT lower(regexp_replace(platform, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS platform "
    "FROM push_events WHERE platform IS NOT NULL) p WHERE c.active"
)


def devices_on_both_days(spark: SparkSession, folder: str, day1: str = "20260310", day2: str = "20260311") -> DataFrame:
    """Devices with rows loaded on both days (an intersection of device sets),
    as one partial-aggregated pass over the two days' partitions."""
    src = pushes(spark, folder).where(F.col("partition_date").isin(day1, day2)).select("device_id", "partition_date")
    flags = src.groupBy("device_id").agg(
        F.bool_or(F.col("partition_date") == day1).alias("_q_d1"),
        F.bool_or(F.col("partition_date") == day2).alias("_q_d2"),
    )
    return flags.where(F.col("_q_d1") & F.col("_q_d2")).select("device_id")


DEVICES_ON_BOTH_DAYS_SQL = (
    "SELECT device_id FROM push_events WHERE partition_date IN ('20260310', '20260311') GROUP BY device_id "
    "HAVING bool_or(partition_date = '20260310') AND bool_or(partition_date = '20260311')"
)


def devices_lost_next_day(spark: SparkSession, folder: str, day1: str = "20260310", day2: str = "20260311") -> DataFrame:
    """Day-1 rows (device_id, one per row) of devices with no day-2 row: set
    subtraction that keeps left duplicates.  The right side is reduced to
    distinct devices first; a hot device on the left is split by adaptive
    skew-join handling."""
    src = pushes(spark, folder)
    left = src.where(F.col("partition_date") == day1).select("device_id")
    right = src.where(F.col("partition_date") == day2).select("device_id").distinct()
    return left.join(right, left["device_id"].eqNullSafe(right["device_id"]), "left_anti")


DEVICES_LOST_NEXT_DAY_SQL = (
    "SELECT a.device_id FROM push_events a WHERE a.partition_date = '20260310' AND NOT EXISTS "
    "(SELECT 1 FROM push_events b WHERE b.partition_date = '20260311' AND b.device_id = a.device_id)"
)


def union_push_days(spark: SparkSession, folder: str, day1: str = "20260310", day2: str = "20260311") -> DataFrame:
    """Rows of day 1 followed by rows of day 2, duplicates kept."""
    src = pushes(spark, folder).select("push_id", "partition_date")
    return src.where(F.col("partition_date") == day1).unionByName(src.where(F.col("partition_date") == day2))


UNION_PUSH_DAYS_SQL = (
    "SELECT push_id, partition_date FROM push_events WHERE partition_date = '20260310' UNION ALL "
    "SELECT push_id, partition_date FROM push_events WHERE partition_date = '20260311'"
)


def latency_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band by first matching case: 0-99 fast, 100-999 normal, 1000+ slow; other rows dropped."""
    lat = F.col("latency_ms")
    cases = [
        ((lat >= 0) & (lat <= 99), F.lit("fast")),
        ((lat >= 100) & (lat <= 999), F.lit("normal")),
        (lat >= 1000, F.lit("slow")),
    ]
    return match_cases(pushes(spark, folder).select("push_id", "latency_ms"), cases, "band", keep=["push_id", "latency_ms"])


LATENCY_BANDS_SQL = (
    "SELECT push_id, latency_ms, CASE WHEN latency_ms BETWEEN 0 AND 99 THEN 'fast' WHEN latency_ms BETWEEN 100 AND 999 "
    "THEN 'normal' ELSE 'slow' END AS band FROM push_events WHERE latency_ms >= 0"
)


def push_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """campaign, lang (JSON strings), title_len (whole number) and validity of each
    push's payload, once per push_id.

    Payloads are parsed before copies are removed, so the shuffle carries the
    few parsed fields instead of payload bodies of several kilobytes; copies
    are identical, so removing them afterwards gives the same rows.
    """
    src = spread(pushes(spark, folder).select("push_id", "payload"))
    obj = F.col("_q_obj")
    parsed = src.select("push_id", "payload", parse_json_object("payload").alias("_q_obj")).select(
        "push_id",
        json_string(obj, "$.campaign").alias("campaign"),
        json_string(obj, "$.lang").alias("lang"),
        json_whole_number(obj, "$.title_len", "bigint").alias("title_len"),
        F.when(F.col("payload").isNotNull(), obj.isNotNull()).alias("valid"),
    )
    return parsed.distinct()


PUSH_PAYLOAD_FIELDS_SQL = """
WITH p AS (SELECT DISTINCT push_id, payload FROM push_events),
j AS (SELECT push_id, payload,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS obj FROM p)
SELECT push_id,
       CASE WHEN json_type(obj, '$.campaign') = 'VARCHAR' THEN json_extract_string(obj, '$.campaign') END AS campaign,
       CASE WHEN json_type(obj, '$.lang') = 'VARCHAR' THEN json_extract_string(obj, '$.lang') END AS lang,
       CASE WHEN json_type(obj, '$.title_len') IN ('BIGINT', 'UBIGINT') THEN json_extract(obj, '$.title_len')::BIGINT END AS title_len,
       CASE WHEN payload IS NULL THEN NULL ELSE obj IS NOT NULL END AS valid
FROM j
"""


# Layout --------------------------------------------------------------------------


def partition_pushes_by_device(spark: SparkSession, folder: str, n: int = 64) -> DataFrame:
    """All rows of a device in one of ``n`` partitions (columns pruned before the shuffle)."""
    return layout.partition_by_key(pushes(spark, folder).select("push_id", "device_id", "push_ts"), n, "device_id")


PARTITION_PUSHES_BY_DEVICE_SQL = "SELECT push_id, device_id, push_ts FROM push_events"


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per physical partition of the push table as read: (partition, rows, partitions)."""
    return layout.partition_profile(pushes(spark, folder))


# Warehouse table -----------------------------------------------------------------


def load_push_partitioned(
    spark: SparkSession, folder: str, table: str | None = None, location: str | None = None, days: list[str] | None = None
) -> DataFrame:
    """Load pushes into a catalog table partitioned by partition_date, exact
    copies stored once.  Loading a day replaces that day's partition only, so a
    rerun, or a restart after a failed run, gives the same table.

    Rows are range-partitioned once on (partition_date, push_id): copies meet in
    one task and are removed there, each task writes one or two days, and a large
    day is split over several tasks.
    """
    table = table or f"push_warehouse_{uuid.uuid4().hex[:12]}"
    location = location or new_folder(spark, "push-warehouse")
    src = pushes(spark, folder)
    if days:
        src = src.where(F.col("partition_date").isin(*days))
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    deduped = src.repartitionByRange(n, "partition_date", "push_id").dropDuplicates()
    catalog.create_partitioned_table(spark, table, src, "partition_date", location)
    if days:
        catalog.replace_partitions(deduped, table, "partition_date", days)
    else:
        catalog.overwrite_partitions(deduped, table)
    return spark.table(table).select(*PUSH_COLUMNS)


LOAD_PUSH_PARTITIONED_SQL = DEDUPE_PUSH_EVENTS_SQL


def warehouse_date_count(spark: SparkSession, table: str, day: str = "20260315") -> DataFrame:
    """Rows of one load day of a warehouse table partitioned by partition_date;
    only that partition is read."""
    return catalog.read_partition(spark, table, "partition_date", day).agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


WAREHOUSE_DATE_COUNT_SQL = "SELECT count(*)::BIGINT AS cnt FROM push_events WHERE partition_date = '20260315'"
