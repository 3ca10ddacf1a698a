"""Incremental jobs on Structured Streaming.

Each job reads a folder of Parquet files as a stream (every new file is new
input), keeps its state in the streaming state store, and saves each
micro-batch's updates in a folder of their own.  Progress lives in a checkpoint
folder; a job started again with the same state folder resumes after the last
committed batch.

A log names the folder that counts for each batch, so a batch that is replayed
after a crash never counts twice.  After every ``MERGE_EVERY`` batches all
updates so far are merged into one table, and readers start from the latest of
these: the current result costs its own size and a few updates, however long
the stream has run.

``run_*`` functions process everything available and stop (an ``availableNow``
trigger), which suits scheduled runs; ``start_*`` functions return the running
query for continuous use.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import split_words
from quarry.operators import upsert

ARTICLE_LINES_SCHEMA = "line_id BIGINT, doc_name STRING, line_no INT, value STRING"
PUSH_EVENTS_SCHEMA = (
    "push_id BIGINT, device_id STRING, user_id BIGINT, category STRING, platform STRING, app_version STRING, "
    "push_ts TIMESTAMP_NTZ, partition_date STRING, latency_ms INT, opened BOOLEAN, payload STRING"
)
PERSON_UPDATES_SCHEMA = (
    "update_id BIGINT, person_id BIGINT, op STRING, name STRING, age BIGINT, city STRING, state STRING, "
    "interests STRING, changed_at TIMESTAMP_NTZ"
)
PERSON_FIELDS = ["name", "age", "city", "state", "interests"]
PERSON_ORDER = ["changed_at", "update_id"]


MERGE_EVERY = 20


@dataclass
class Job:
    """A stream of updates that can be merged at any time into the current result."""

    name: str
    schema: str  # of the arriving files
    updates: Callable[[DataFrame], DataFrame]  # what the stream keeps of the rows
    merge: Callable[[DataFrame], DataFrame]  # many updates into fewer that say the same
    shape: Callable[[DataFrame], DataFrame] = lambda batch: batch  # a batch's updates as they are saved

    def start(self, spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None, available_now: bool = False) -> StreamingQuery:
        reader = spark.readStream.schema(self.schema).option("recursiveFileLookup", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", int(files_per_batch))

        def save(batch: DataFrame, batch_id: int) -> None:
            save_updates(self.shape(batch), state_dir, batch_id, merged=False)
            if (batch_id + 1) % MERGE_EVERY == 0:
                save_updates(self.merge(self.saved(batch.sparkSession, state_dir)), state_dir, batch_id, merged=True)

        writer = self.updates(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(save)
        writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint").queryName(self.name)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def run(self, spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None, state_partitions: int | None = None) -> None:
        """Process all that has arrived, then stop.

        A new stream keeps its number of state partitions in its checkpoint;
        ``state_partitions`` sets it in a session of the stream's own.
        """
        own = spark.newSession()
        own.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions or spark.conf.get("spark.sql.shuffle.partitions"))))
        query = self.start(own, source, state_dir, files_per_batch, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed: {query.exception()}")

    def saved(self, spark: SparkSession, state_dir: str) -> DataFrame:
        """The latest merged table and all updates since."""
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log").collect()  # one short row per batch
        except AnalysisException:
            return self.shape(self.updates(spark.createDataFrame([], self.schema)))  # nothing has arrived yet
        last = max((r.batch for r in log if r.merged), default=-1)
        counting = {}
        for r in log:
            if r.batch > last or (r.batch == last and r.merged):
                counting[r.batch] = min(counting.get(r.batch, r.folder), r.folder)
        return spark.read.parquet(*[f"{state_dir}/updates/{folder}" for folder in counting.values()])

    def current(self, spark: SparkSession, state_dir: str) -> DataFrame:
        return self.merge(self.saved(spark, state_dir))


LOG_SCHEMA = "batch long, folder string, merged boolean"


def save_updates(updates: DataFrame, state_dir: str, batch: int, merged: bool) -> None:
    """Save updates in a new folder; they count once the log names it."""
    folder = uuid.uuid4().hex
    updates.write.parquet(f"{state_dir}/updates/{folder}")
    updates.sparkSession.createDataFrame([(batch, folder, merged)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/log")


# Word count ----------------------------------------------------------------------

WORD_COUNT = Job(
    "word_count",
    ARTICLE_LINES_SCHEMA,
    lambda lines: lines.select(F.explode(split_words("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt")),
    lambda counts: counts.groupBy("word").agg(F.max("cnt").alias("cnt")),  # running counts only grow
)


def start_word_count(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Running word counts over text-line files arriving in ``source``."""
    return WORD_COUNT.start(spark, source, state_dir, files_per_batch)


def run_word_count(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Count all words that have arrived so far, then stop; returns the counts."""
    WORD_COUNT.run(spark, source, state_dir, files_per_batch, state_partitions)
    return WORD_COUNT.current(spark, state_dir)


# Daily push counts --------------------------------------------------------------------

DAILY_PUSH_COUNTS = Job(
    "daily_push_counts",
    PUSH_EVENTS_SCHEMA,
    lambda rows: rows.select("push_id", "partition_date").dropDuplicates(["push_id"]).groupBy("partition_date").agg(F.count(F.lit(1)).alias("pushes")),
    lambda counts: counts.groupBy("partition_date").agg(F.max("pushes").alias("pushes")),
)


def start_daily_push_counts(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Distinct pushes per load day over push rows arriving in ``source``;
    a push_id seen before, in any batch, adds nothing."""
    return DAILY_PUSH_COUNTS.start(spark, source, state_dir, files_per_batch)


def run_daily_push_counts(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Count distinct pushes per load day over all push rows that have arrived
    so far, re-delivered ids counted once, then stop; returns (partition_date, pushes)."""
    DAILY_PUSH_COUNTS.run(spark, source, state_dir, files_per_batch, state_partitions)
    return DAILY_PUSH_COUNTS.current(spark, state_dir)


# Device sessions --------------------------------------------------------------------


def join_parts(grouped: GroupedData) -> DataFrame:
    """One part of a session for each group of parts."""
    return grouped.agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("pushes").alias("pushes"), F.sum("opened").alias("opened")
    )


def merge_within_gap(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Join a device's parts that start in the same time slice as long as the gap.

    They belong to one session in any case.  What is left of a device grows
    with the time it covers, however many pushes it gets.
    """
    known = F.coalesce("started", F.lit("1970-01-01").cast("timestamp_ntz"))  # a slice takes no nulls
    slices = F.window(known, f"{max(gap_minutes * 60_000_000, 1)} microseconds")
    return join_parts(parts.groupBy("device_id", F.isnull("started").alias("unknown"), slices)).drop("unknown", "window")


def merge_sessions(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Join parts of sessions (device_id, started, ended, pushes, opened) that lie at most the gap apart."""
    parts = merge_within_gap(parts, gap_minutes)
    in_order = Window.partitionBy("device_id").orderBy("started", "ended")
    reached = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started") > reached + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(False))
    numbered = parts.withColumn("apart", apart).withColumn("session", F.count_if("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return join_parts(numbered.groupBy("device_id", "session")).drop("session")


def device_sessions(gap_minutes: int) -> Job:
    """Each batch's new pushes are saved as parts of sessions; a late push may extend a session or join two."""
    opened = F.coalesce(F.col("opened"), F.lit(False)).cast("long").alias("opened")
    return Job(
        "device_sessions",
        PUSH_EVENTS_SCHEMA,
        lambda rows: rows.select("push_id", "device_id", "push_ts", "opened").dropDuplicates(["push_id"]),
        lambda parts: merge_sessions(parts, gap_minutes),
        lambda batch: merge_sessions(
            batch.select("device_id", F.col("push_ts").alias("started"), F.col("push_ts").alias("ended"), F.lit(1).cast("long").alias("pushes"), opened), gap_minutes
        ),
    )


def start_device_sessions(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None, gap_minutes: int = 30) -> StreamingQuery:
    """Push sessions of every device over push rows arriving in ``source`` in any order."""
    return device_sessions(gap_minutes).start(spark, source, state_dir, files_per_batch)


def run_device_sessions(
    spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None, state_partitions: int | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Add all pushes that have arrived so far, then stop; returns (device_id, started, ended, pushes, opened)."""
    job = device_sessions(gap_minutes)
    job.run(spark, source, state_dir, files_per_batch, state_partitions)
    return job.current(spark, state_dir)


DEVICE_SESSIONS_SQL = """
WITH p AS (SELECT push_id, any_value(device_id) AS device_id, any_value(push_ts) AS t, any_value(opened) AS o FROM push_events GROUP BY push_id),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, false) AS apart FROM p WINDOW w AS (PARTITION BY device_id ORDER BY t, push_id)),
s AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY device_id ORDER BY t, push_id) AS session FROM g)
SELECT device_id, min(t) AS started, max(t) AS ended, count(*)::BIGINT AS pushes, count(*) FILTER (WHERE o)::BIGINT AS opened FROM s GROUP BY device_id, session
"""


# People change feed --------------------------------------------------------------------

PEOPLE_CHANGES = Job(
    "people_changes",
    PERSON_UPDATES_SCHEMA,
    lambda changes: upsert.summarize_changes(changes, "person_id", PERSON_FIELDS, PERSON_ORDER),
    lambda summaries: upsert.merge_summaries(summaries, "person_id", PERSON_FIELDS),
)


def start_people_changes(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Per-person change summaries over change rows arriving in ``source`` in
    any order; a late change never overrides a later-ordered one."""
    return PEOPLE_CHANGES.start(spark, source, state_dir, files_per_batch)


def run_people_changes(
    spark: SparkSession,
    people: DataFrame,
    source: str,
    state_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Merge every person change that has arrived so far, in any order, into the
    people table, then stop; returns the merged people table."""
    PEOPLE_CHANGES.run(spark, source, state_dir, files_per_batch, state_partitions)
    summaries = PEOPLE_CHANGES.current(spark, state_dir)
    return upsert.apply_summary(people, summaries, "person_id", PERSON_FIELDS).select(*people.columns)
