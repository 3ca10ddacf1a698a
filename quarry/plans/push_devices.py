"""What devices do over time: releases, return visits, gaps between pushes, and
categories opened together; and repeatable draws for bootstrap estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalize_code
from quarry.operators.ordering import with_index
from quarry.operators.sampling import sample_weighted, sample_with_replacement
from quarry.operators.summaries import heavy_values, rolling_distinct, store_distinct_sketches
from quarry.plans.pushes import CATEGORIES, hash_sql, norm_sql, pushes
from quarry.sources.tables import new_folder, read_table


def version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a push day's devices seen with each app version:
    (push_day, app_version, devices, share).  A null version is one of its own."""
    seen = pushes(spark, folder).select(F.to_date("push_ts").alias("push_day"), "app_version", "device_id").distinct()
    per_day = seen.groupBy("push_day").agg(F.count_distinct("device_id").alias("all"))
    per_version = seen.groupBy("push_day", "app_version").agg(F.count(F.lit(1)).alias("devices"))
    return per_version.join(per_day, "push_day").select("push_day", "app_version", "devices", (F.col("devices") / F.col("all")).alias("share"))


VERSION_ADOPTION_SQL = """
WITH s AS (SELECT DISTINCT push_ts::DATE AS push_day, app_version, device_id FROM push_events),
d AS (SELECT push_day, count(DISTINCT device_id) AS n FROM s GROUP BY 1)
SELECT push_day, app_version, count(*)::BIGINT AS devices, count(*) / any_value(n)::DOUBLE AS share
FROM s JOIN d USING (push_day) GROUP BY push_day, app_version
"""


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Devices by the day they first opened a push, and the share of them that
    opened one again so many days later:
    (cohort_day, day_offset, devices, cohort_size, retention)."""
    opened = pushes(spark, folder).where("opened").select("device_id", F.to_date("push_ts").alias("day"))
    # a device has at most one entry per calendar day, however busy it is
    devices = opened.groupBy("device_id").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    active = devices.select("cohort_day", F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_offset")).agg(F.count(F.lit(1)).alias("devices"))
    sizes = devices.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "day_offset", "devices", "cohort_size", (F.col("devices") / F.col("cohort_size")).alias("retention")
    )


DEVICE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT device_id, push_ts::DATE AS day FROM push_events WHERE opened),
c AS (SELECT device_id, min(day) AS cohort_day FROM a GROUP BY 1),
n AS (SELECT cohort_day, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*)::BIGINT AS devices, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size)::DOUBLE AS retention
FROM a JOIN c USING (device_id) JOIN n USING (cohort_day) GROUP BY 1, 2
"""


def device_push_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each push's position among its device's pushes and the microseconds since the
    one before: (device_id, pos, push_id, gap_us).

    Positions come from ranges of the whole table and neighbours are joined on
    (device, position), so no task holds all pushes of the busiest device."""
    once = pushes(spark, folder).select("device_id", "push_id", "push_ts").dropDuplicates(["push_id"])
    placed = with_index(once, ["push_ts", "push_id"], index_col="pos", partition_by="device_id")
    before = placed.select("device_id", (F.col("pos") + 1).alias("pos"), F.col("push_ts").alias("before"))
    micros = lambda t: F.unix_micros(F.col(t).cast("timestamp"))
    return placed.join(before, ["device_id", "pos"], "left").select(
        "device_id", "pos", "push_id", (micros("push_ts") - micros("before")).alias("gap_us")
    )


DEVICE_PUSH_GAPS_SQL = """
SELECT device_id, (row_number() OVER w - 1)::BIGINT AS pos, push_id, epoch_us(push_ts) - epoch_us(lag(push_ts) OVER w) AS gap_us
FROM (SELECT DISTINCT device_id, push_id, push_ts FROM push_events)
WINDOW w AS (PARTITION BY device_id ORDER BY push_ts, push_id)
"""


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of known categories that devices opened both of, and how much more
    often than chance: (category_a, category_b, devices, lift)."""
    codes = read_table(spark, folder, CATEGORIES).select(F.col("category_code").alias("code"))
    opened = pushes(spark, folder).where("opened").select("device_id", normalize_code("category").alias("code"))
    # the category table is a short fixed list, so a device's set of codes is short
    sets = opened.distinct().join(codes, "code").groupBy("device_id").agg(F.sort_array(F.collect_set("code")).alias("codes"))
    one = sets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("codes", F.posexplode("codes").alias("i", "category_a"))
    pairs = first.select("category_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("category_b"))
    both = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("devices"))
    total = sets.agg(F.count(F.lit(1)).alias("all"))
    lift = F.col("devices").cast("double") * F.col("all") / (F.col("a").cast("double") * F.col("b"))
    return (
        both.join(one.select(F.col("code").alias("category_a"), F.col("n").alias("a")), "category_a")
        .join(one.select(F.col("code").alias("category_b"), F.col("n").alias("b")), "category_b")
        .crossJoin(total)  # one row
        .select("category_a", "category_b", "devices", lift.alias("lift"))
    )


CATEGORY_AFFINITY_SQL = f"""
WITH o AS (SELECT DISTINCT device_id, category_code AS c FROM push_events JOIN categories ON category_code = {norm_sql('category')} WHERE opened),
n AS (SELECT c, count(*) AS n FROM o GROUP BY c)
SELECT x.c AS category_a, y.c AS category_b, count(*)::BIGINT AS devices,
       count(*)::DOUBLE * (SELECT count(DISTINCT device_id) FROM o) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM o x JOIN o y ON x.device_id = y.device_id AND x.c < y.c JOIN n a ON a.c = x.c JOIN n b ON b.c = y.c GROUP BY 1, 2
"""


def resample_pushes(spark: SparkSession, folder: str, n: int | None = None, seed: int = 2) -> DataFrame:
    """``n`` push rows drawn with replacement, by default as many as the table has:
    (draw, push_id, latency_ms).  Equal parameters give equal draws."""
    return sample_with_replacement(pushes(spark, folder).select("push_id", "latency_ms"), ["push_id"], n, seed)


def resample_pushes_sql(n: str = "(SELECT count(*) FROM push_events)", seed: int = 2) -> str:
    return f"""
WITH p AS (SELECT push_id, latency_ms, row_number() OVER (ORDER BY push_id) - 1 AS pos FROM push_events),
d AS (SELECT i AS draw, ('0x' || substr(md5('{int(seed)}:' || i), 1, 15))::BIGINT % (SELECT count(*) FROM push_events) AS pos
      FROM range({n}) r(i) WHERE (SELECT count(*) FROM push_events) > 0)
SELECT draw::BIGINT AS draw, push_id, latency_ms FROM d JOIN p USING (pos)
"""


RESAMPLE_PUSHES_SQL = resample_pushes_sql()


def rolling_active_devices(spark: SparkSession, folder: str, max_error: float = 0.05) -> DataFrame:
    """Devices that opened a push in the 1, 7 and 28 days up to each day, estimated:
    (day, daily, weekly, monthly).

    The pushes are read once, to save one small sketch per day; every span is then
    answered from the sketches alone."""
    sketches = new_folder(spark, "active-devices")
    opened = pushes(spark, folder).where("opened").select(F.to_date("push_ts").alias("day"), "device_id")
    store_distinct_sketches(opened, "day", "device_id", sketches, max_error)
    stored = spark.read.schema("sketch binary, day date").parquet(sketches)
    return rolling_distinct(stored, "day", {"daily": 1, "weekly": 7, "monthly": 28})


def heaviest_devices(spark: SparkSession, folder: str, share: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Devices that take at least ``share`` of all push rows, with bounds of their row count:
    (device_id, low, high)."""
    return heavy_values(pushes(spark, folder), "device_id", share, error).withColumnRenamed("value", "device_id")


def sample_devices_weighted(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` different devices, likelier the more pushes they get: (device_id, pushes, draw_key)."""
    once = pushes(spark, folder).select("push_id", "device_id").dropDuplicates(["push_id"])
    return sample_weighted(once.groupBy("device_id").agg(F.count(F.lit(1)).alias("pushes")), "device_id", "pushes", n, seed)


def sample_devices_weighted_sql(n: int = 100, seed: int = 42) -> str:
    return f"""
WITH w AS (SELECT device_id, count(DISTINCT push_id)::BIGINT AS pushes FROM push_events GROUP BY 1)
SELECT device_id, pushes, -ln({hash_sql('device_id', seed)} + 1 / 4294967296.0) / pushes AS draw_key FROM w ORDER BY draw_key, device_id LIMIT {int(n)}
"""


SAMPLE_DEVICES_WEIGHTED_SQL = sample_devices_weighted_sql()
