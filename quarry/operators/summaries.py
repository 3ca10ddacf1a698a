"""Summaries of bounded size that can be stored and merged.

* Distinct-count sketches, one per period: any span of periods is answered by
  merging sketches, never by reading the rows again.
* Heavy values: counters for a fixed number of values, whose bounds always hold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_size(max_error: float) -> int:
    """log2 of the registers a sketch needs so that an error above ``max_error`` is a six-sigma event."""
    return min(max(math.ceil(2 * math.log2(6 * 1.04 / max_error)), 4), 21)


def store_distinct_sketches(df: DataFrame, period: str, value: str, path: str, max_error: float) -> None:
    """Save one sketch of the distinct ``value``s of each ``period`` in ``df`` under ``path``.

    Each period has its own folder, so saving some periods leaves the others as they are.
    """
    sketches = df.groupBy(period).agg(F.hll_sketch_agg(value, sketch_size(max_error)).alias("sketch"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(path)


def rolling_distinct(sketches: DataFrame, day: str, spans: Mapping[str, int]) -> DataFrame:
    """For each stored day and each named span: estimated distinct values in that many days up to it.

    A sketch is sent to the days whose longest span holds it; only sketches move.
    """
    longest = max(spans.values())
    reached = sketches.select(F.col(day).alias("_q_from"), "sketch", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("_q_age"))
    reached = reached.withColumn(day, F.date_add("_q_from", F.col("_q_age")))
    merged = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_q_age") < days, F.col("sketch"))))
    return reached.groupBy(day).agg(F.min("_q_age").alias("_q_age"), *[merged(n).alias(name) for name, n in spans.items()]).where("_q_age = 0").drop("_q_age")


class HeavyCounters:
    """Counts of at most ``size`` values; each falls short of the truth by no more than ``missed``.

    When there are too many, the count of the first one beyond ``size`` is taken
    from all and those left without a count are dropped.  That removes at least
    (size + 1) * count rows' worth, so ``missed`` stays below total / size.
    """

    def __init__(self, size: int):
        self.size, self.counts, self.missed, self.total = size, Counter(), 0, 0

    def add(self, counts: Mapping[str, int], missed: int, total: int) -> None:
        self.counts.update(counts)
        self.missed += missed
        self.total += total
        if len(self.counts) > self.size:
            cut = sorted(self.counts.values(), reverse=True)[self.size]
            self.counts = Counter({v: n - cut for v, n in self.counts.items() if n > cut})
            self.missed += cut


def heavy_values(df: DataFrame, value: Column | str, share: float, error: float) -> DataFrame:
    """Values that make up at least ``share`` of all rows: (value, low, high), the true count lying between the two.

    None with a true share below ``share - error`` is among them, and
    high - low is at most ``error`` of the row count.  Rows are read once, each
    task keeps 1 / error counters, and tasks' counters are merged in two steps.
    Null values count as rows and are never reported.
    """
    size = math.ceil(1 / error)

    def batch_of(rows: list[tuple], names: str) -> pa.RecordBatch:
        schema = pa.schema([(n, pa.string() if n == "value" else pa.int64()) for n in names.split()])
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    def counters(c: HeavyCounters) -> pa.RecordBatch:
        return batch_of([(v, n, 0, 0) for v, n in c.counts.items()] + [(None, 0, c.missed, c.total)], "value n missed total")

    def bounds(c: HeavyCounters) -> pa.RecordBatch:
        return batch_of([(v, n, n + c.missed) for v, n in c.counts.items() if n + c.missed >= share * c.total], "value low high")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = HeavyCounters(size)
        for batch in batches:
            found = batch.column(0).drop_null().value_counts()
            own.add(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True)), 0, batch.num_rows)
        yield counters(own)

    def merge(result: Callable[[HeavyCounters], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = HeavyCounters(size)
            for batch in batches:
                found = Counter()
                for v, n in zip(batch["value"].to_pylist(), batch["n"].to_pylist(), strict=True):
                    found[v] += n
                del found[None]
                own.add(found, sum(batch["missed"].to_pylist()), sum(batch["total"].to_pylist()))
            yield result(own)

        return merged

    schema = "value string, n long, missed long, total long"
    source = df.select(F.col(value) if isinstance(value, str) else value)
    groups = math.isqrt(source.rdd.getNumPartitions()) + 1
    some = source.mapInArrow(count, schema).repartition(groups).mapInArrow(merge(counters), schema)
    return some.repartition(1).mapInArrow(merge(bounds), "value string, low long, high long")
