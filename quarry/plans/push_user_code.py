"""User code over the push table: a vectorized per-row function, functions
over whole partitions and whole shards, a user aggregator and an external sink.

Each runs on the executors on Arrow batches and holds at most one batch plus
its own small state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import CONTROL_AND_SPACE
from quarry.operators import custom
from quarry.plans.pushes import norm_sql, pushes
from quarry.sources.tables import new_folder, spread


def normalize_codes(codes: pd.Series) -> pd.Series:
    """Vectorized per-row function: trim characters up to U+0020, lower-case, empty -> null."""
    t = codes.str.strip(CONTROL_AND_SPACE).str.lower()
    return t.where(t.notna() & (t != ""), None)


def normalize_category_udf(spark: SparkSession, folder: str) -> DataFrame:
    """category_norm of every row through a user-supplied vectorized function."""
    fn = custom.apply_function(normalize_codes, "string")
    return spread(pushes(spark, folder).select("push_id", "category")).select("push_id", fn("category").alias("category_norm"))


NORMALIZE_CATEGORY_UDF_SQL = f"SELECT push_id, {norm_sql('category')} AS category_norm FROM push_events"


def _sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """User function over one whole partition: row count and latency sum."""
    rows, total, seen = 0, 0, 0
    for b in batches:
        rows += len(b)
        lat = b["latency_ms"].dropna()
        seen += len(lat)
        total += int(lat.sum())
    ctx = TaskContext.get()
    yield pd.DataFrame(
        {
            "partition": [ctx.partitionId() if ctx else 0],
            "rows": [rows],
            "total": pd.array([total if seen else None], dtype="Int64"),
        }
    )


def partition_latency_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Run a user function over each physical partition; it sums latencies."""
    src = pushes(spark, folder).select("latency_ms")
    return custom.map_partitions(src, _sum_partition, "partition int, rows bigint, total bigint")


class LatencyShardSum:
    """Per-shard user function: the shard number and the sum of its latencies."""

    def start(self, shard):
        return (0, 0)

    def add(self, state, batch):
        lat = batch["latency_ms"].dropna()
        return (state[0] + int(lat.sum()), state[1] + len(lat))

    def merge(self, state, other):
        return (state[0] + other[0], state[1] + other[1])

    def finish(self, shard, state):
        return pd.DataFrame(
            {"shard": [int(shard)], "total": pd.array([state[0] if state[1] else None], dtype="Int64")}
        )


def shard_latency_sums(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    """A user function per shard (push_id mod 4) that gets the shard number and
    every row of its shard.  Its sums can be merged, so rows stay where they are
    read and only one state per partition and shard moves."""
    src = pushes(spark, folder).select("push_id", "latency_ms")
    shard = F.pmod("push_id", F.lit(shards)).cast("int")
    return custom.fold_shards(src, shard, LatencyShardSum(), "shard int, total bigint")


SHARD_LATENCY_SUMS_SQL = "SELECT (push_id % 4)::INTEGER AS shard, sum(latency_ms)::BIGINT AS total FROM push_events GROUP BY 1"


class LatencyStats:
    """User aggregator with state (rows, total, maximum) and seed (0, 0, null):
    an update adds one row and, for a known latency, adds it to the total and
    raises the maximum; a merge adds counts and totals and keeps the larger maximum."""

    state_fields = ("rows", "total", "max_latency")

    def update(self, batch: pd.DataFrame, key: str) -> pd.DataFrame:
        g = batch.groupby(key, sort=False)["latency_ms"]
        out = pd.DataFrame({"rows": g.size(), "total": g.sum(min_count=0), "max_latency": g.max()})
        return self._typed(out.reset_index())

    def merge(self, states: pd.DataFrame, key: str) -> pd.DataFrame:
        g = states.groupby(key, sort=False)
        out = g.agg(rows=("rows", "sum"), total=("total", "sum"), max_latency=("max_latency", "max"))
        return self._typed(out.reset_index())

    @staticmethod
    def _typed(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.astype({"rows": "int64", "total": "int64", "max_latency": "Int32"})


def device_latency_aggregator(spark: SparkSession, folder: str) -> DataFrame:
    """(rows, total, max latency) per device through a user seed/update/merge,
    combined per partition before the shuffle."""
    src = pushes(spark, folder).select("device_id", "latency_ms")
    return custom.apply_aggregator(
        src, "device_id", LatencyStats(), "device_id string, rows bigint, total bigint, max_latency int"
    )


DEVICE_LATENCY_AGGREGATOR_SQL = (
    "SELECT device_id, count(*)::BIGINT AS rows, coalesce(sum(latency_ms), 0)::BIGINT AS total, max(latency_ms) AS max_latency "
    "FROM push_events GROUP BY device_id"
)


def export_push_partitions(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Send every push row to an external folder through user functions.

    A per-row function formats a row as a line of JSON, and a per-partition
    function runs it over its rows and counts them.  Spark writes the lines, so
    ``sink`` can be any storage it reaches, a retried task leaves no second copy,
    and nothing stays on an executor's disk.  Returns what the folder then holds:
    (partition, rows).
    """
    sink = sink or new_folder(spark, "push-export")

    def format_row(row: dict) -> str:
        return json.dumps(row, ensure_ascii=False, default=str)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        for b in batches:
            lines = [format_row(row) for row in b.to_pylist()]
            yield pa.RecordBatch.from_pydict({"partition": pa.array([ctx.partitionId()] * len(lines), pa.int32()), "line": pa.array(lines, pa.string())})

    sent = pushes(spark, folder).mapInArrow(send_partition, "partition int, line string")
    sent.write.partitionBy("partition").option("lineSep", "\n").text(sink)
    stored = spark.read.schema("value string, partition int").option("lineSep", "\n").text(sink)
    return stored.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
