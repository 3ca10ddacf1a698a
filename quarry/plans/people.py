"""Jobs over the ``people`` table: grouping, layout and reuse, and round trips
through external storage.  The change feed is handled in ``people_changes``
and person files in ``person_files``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import comma_pieces, java_trim
from quarry.operators import aggregate as agg
from quarry.operators import layout, views
from quarry.operators.transform import row_to_map
from quarry.sources import files, jdbc
from quarry.sources.tables import from_range, new_folder, read_table

PEOPLE = "people"
UPDATES = "person_updates"
PEOPLE_COLUMNS = ["person_id", "name", "age", "city", "state", "interests", "updated_at"]
CHANGE_FIELDS = ["name", "age", "city", "state", "interests"]
CHANGE_ORDER = ["changed_at", "update_id"]


# DuckDB expression: trim characters up to U+0020 from both ends
def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PEOPLE)


def updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, UPDATES)


# Grouping ---------------------------------------------------------------------


def people_by_age_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids (ascending) per decade of age, floor(age / 10); null age is a group.

    There are few decades, each holding many people, so each list is sorted in
    id ranges by many tasks and the ranges are concatenated in order."""
    # floor division in whole numbers: -1 gives -1, and large ages stay exact
    src = people(spark, folder).select("person_id", F.expr("(age - pmod(age, 10)) div 10").alias("decade"))
    return agg.split_ordered_list(src, "decade", "person_id", "person_id", agg.id_range("person_id"), "person_ids")


PEOPLE_BY_AGE_DECADE_SQL = (
    "SELECT floor(age / 10)::BIGINT AS decade, list(person_id ORDER BY person_id) AS person_ids FROM people GROUP BY 1"
)


def state_ids_by_shard(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    """Person ids per state: each shard (person_id mod 4) prepends its ids in id
    order, so lists come out descending, then shard lists are concatenated in
    shard order.

    A state's shard list is itself built from descending id-range pieces, so a
    state holding many people is sorted by many tasks."""
    src = people(spark, folder).select(
        "state", F.pmod("person_id", F.lit(shards)).alias("_q_shard"), "person_id",
        (-F.col("person_id")).alias("_q_desc"),
    )
    per_shard = agg.split_ordered_list(
        src, ["state", "_q_shard"], "person_id", "_q_desc", agg.id_range("_q_desc"), "_q_ids"
    )
    return per_shard.groupBy("state").agg(agg.concat_in_order("_q_ids", "_q_shard").alias("person_ids"))


STATE_IDS_BY_SHARD_SQL = """
SELECT state, flatten(list(ids ORDER BY shard)) AS person_ids FROM (
  SELECT state, person_id % 4 AS shard, list(person_id ORDER BY person_id DESC) AS ids FROM people GROUP BY 1, 2)
GROUP BY state
"""


def people_shard_lists(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Each shard's person ids (person_id mod n) as one ascending array."""
    src = people(spark, folder).select("person_id")
    out = layout.collect_shards(src, F.pmod("person_id", F.lit(n)).cast("int"), "person_id", "person_id", out="person_ids")
    return out.select("shard", "person_ids")


PEOPLE_SHARD_LISTS_SQL = "SELECT (person_id % 1000)::INTEGER AS shard, list(person_id ORDER BY person_id) AS person_ids FROM people GROUP BY 1"


def person_interests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty, trimmed comma piece of interests: (person_id, pos, interest)."""
    src = people(spark, folder).select("person_id", comma_pieces("interests").alias("_q_pieces"))
    return src.select("person_id", F.posexplode("_q_pieces").alias("pos", "interest")).select(
        "person_id", F.col("pos").cast("int"), "interest"
    )


PERSON_INTERESTS_SQL = f"""
SELECT person_id, (generate_subscripts(l, 1) - 1)::INTEGER AS pos, unnest(l) AS interest FROM (
  SELECT person_id, list_filter(list_transform(string_split(interests, ','), lambda x: {trim_sql('x')}), lambda x: x <> '') AS l
  FROM people)
"""


def people_as_maps(spark: SparkSession, folder: str) -> DataFrame:
    """name and age of every person as a name-to-text map."""
    return people(spark, folder).select("person_id", row_to_map(["name", "age"]).alias("fields"))


PEOPLE_AS_MAPS_SQL = "SELECT person_id, MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS fields FROM people"


def global_view_state_counts(spark: SparkSession, folder: str, view: str = "people_shared") -> DataFrame:
    """People per state, counted with SQL from a second session over a global view.

    The view is dropped before returning; the returned frame keeps the plan it
    was analyzed with.
    """
    qualified = views.global_view(people(spark, folder), view, replace=True)
    other = spark.newSession()
    try:
        return other.sql(f"SELECT state, count(*) AS cnt FROM {qualified} GROUP BY state")
    finally:
        spark.catalog.dropGlobalTempView(view)


GLOBAL_VIEW_STATE_COUNTS_SQL = "SELECT state, count(*)::BIGINT AS cnt FROM people GROUP BY state"


def number_range(spark: SparkSession, folder: str, a: int = 1, b: int | None = None, slices: int = 8) -> DataFrame:
    """Integers a..b inclusive in ``slices`` slices; b defaults to the people row count."""
    if b is None:
        b = people(spark, folder).count()
    return from_range(spark, a, b, slices)


NUMBER_RANGE_SQL = "SELECT unnest(range(1, (SELECT count(*) FROM people) + 1))::BIGINT AS value"


# Layout and reuse ----------------------------------------------------------------


def repartition_people_even(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """The people rows spread round-robin over exactly ``n`` partitions."""
    return layout.repartition_even(people(spark, folder), n)


def coalesce_people(spark: SparkSession, folder: str, n: int = 2, shuffle: bool = False) -> DataFrame:
    """The people rows in at most ``n`` partitions without a shuffle (exactly ``n`` with one)."""
    return layout.coalesce_partitions(people(spark, folder), n, shuffle=shuffle)


PEOPLE_ROWS_SQL = "SELECT * FROM people"
REPARTITION_PEOPLE_EVEN_SQL = PEOPLE_ROWS_SQL
COALESCE_PEOPLE_SQL = PEOPLE_ROWS_SQL


def cache_people(spark: SparkSession, folder: str, level: str = "memory_and_disk", report: Callable[[str], None] = print) -> DataFrame:
    """Clean people (name trimmed) and keep them at ``level`` while two queries
    reuse them; ``report`` is told the storage level they are held at.  The
    storage is released before returning the cleaned rows."""
    cleaned = people(spark, folder).withColumn("name", java_trim("name"))
    with layout.persisted(cleaned, level) as cached:
        expected = layout.storage_level(level)
        if cached.storageLevel != expected:
            raise RuntimeError(f"cached at {cached.storageLevel}, expected {expected}")
        report(f"people cached at storage level {cached.storageLevel}")
        first, second = cached.count(), cached.select("person_id").distinct().count()
        if first != second:
            raise RuntimeError("person_id is not unique in the cached table")
    return cleaned


CACHE_PEOPLE_SQL = f"SELECT person_id, {trim_sql('name')} AS name, age, city, state, interests, updated_at FROM people"


def people_per_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct people listing each interest (trimmed, case kept)."""
    return (
        person_interests(spark, folder)
        .select("interest", "person_id").distinct()
        .groupBy("interest").agg(F.count(F.lit(1)).cast("bigint").alias("people"))
    )


PEOPLE_PER_INTEREST_SQL = f"""
SELECT interest, count(DISTINCT person_id)::BIGINT AS people FROM ({PERSON_INTERESTS_SQL}) GROUP BY interest
"""


# External storage ---------------------------------------------------------------------


def people_database_roundtrip(spark: SparkSession, folder: str, slices: int = 8, conn: jdbc.Connection | None = None) -> DataFrame:
    """Write people to a new database table, then read it back in ``slices``
    parallel range reads on person_id between its smallest and largest value."""
    conn = conn or jdbc.connection_from_conf(spark)
    table = f"PEOPLE_{uuid.uuid4().hex[:12].upper()}"
    src = people(spark, folder)
    jdbc.write_table(src, conn, table, mode="error")
    bounds = src.agg(F.min("person_id").alias("lo"), F.max("person_id").alias("hi")).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds["lo"] is not None else (0, 0)
    back = jdbc.read_table(spark, conn, table, column="person_id", lower=lo, upper=hi + 1, slices=slices)
    return back.select(*PEOPLE_COLUMNS)


PEOPLE_DATABASE_ROUNDTRIP_SQL = PEOPLE_ROWS_SQL


def people_save_modes(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """For each save mode, a folder already holding the people under 30 receives
    all people under that mode: (mode, failed, rows afterwards)."""
    base = base or new_folder(spark, "save-modes")
    src = people(spark, folder)
    young = src.where(F.col("age") < 30)
    results = []
    for mode in files.SAVE_MODES:
        path = f"{base}/{mode}"
        files.write_parquet(young, path, "error")
        failed = files.try_write_parquet(src, path, mode)
        results.append(
            files.read_parquet(spark, path).agg(
                F.lit(mode).alias("mode"), F.lit(failed).alias("failed"), F.count(F.lit(1)).cast("bigint").alias("rows")
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


PEOPLE_SAVE_MODES_SQL = """
WITH y AS (SELECT count(*) AS n FROM people WHERE age < 30), a AS (SELECT count(*) AS n FROM people)
SELECT 'error' AS mode, true AS failed, y.n::BIGINT AS rows FROM y
UNION ALL SELECT 'append', false, (y.n + a.n)::BIGINT FROM y, a
UNION ALL SELECT 'overwrite', false, a.n::BIGINT FROM a
UNION ALL SELECT 'ignore', false, y.n::BIGINT FROM y
"""


def people_snapshot_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save people with a nested address and a tag list as a binary snapshot and
    restore it unchanged."""
    path = path or new_folder(spark, "people-snapshot")
    address = F.when(
        F.col("city").isNotNull() | F.col("state").isNotNull(), F.struct("city", "state")
    ).alias("address")
    tags = F.coalesce(comma_pieces("interests"), F.array().cast("array<string>")).alias("tags")
    nested = people(spark, folder).select("person_id", "name", "age", address, tags, "updated_at")
    files.write_snapshot(nested, path)
    return files.read_snapshot(spark, path)


PEOPLE_SNAPSHOT_ROUNDTRIP_SQL = f"""
SELECT person_id, name, age,
       CASE WHEN city IS NULL AND state IS NULL THEN NULL ELSE {{'city': city, 'state': state}} END AS address,
       coalesce(list_filter(list_transform(string_split(interests, ','), lambda x: {trim_sql('x')}), lambda x: x <> ''), []::VARCHAR[]) AS tags,
       updated_at
FROM people
"""
