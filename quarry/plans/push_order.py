"""Ordered views of the push table: positions, top-k, contiguous batches,
repeatable samples and estimates drawn from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import poisson_cdf
from quarry.functions.text import normalize_code
from quarry.operators import aggregate as agg
from quarry.operators import ordering, sampling
from quarry.plans.pushes import hash_sql, norm_sql, pushes


def pushes_sorted_by_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with its position in (latency desc nulls last, push_id) order."""
    src = pushes(spark, folder).select("push_id", "latency_ms")
    order = [F.col("latency_ms").desc_nulls_last(), F.col("push_id").asc()]
    return ordering.with_index(src, order, index_col="pos").select("pos", "push_id", "latency_ms")


PUSHES_SORTED_BY_LATENCY_SQL = (
    "SELECT (row_number() OVER (ORDER BY latency_ms DESC NULLS LAST, push_id) - 1)::BIGINT AS pos, push_id, latency_ms FROM push_events"
)


def first_pushes(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (push_ts, push_id) with positions from 0."""
    src = pushes(spark, folder).select("push_id", "push_ts")
    top = ordering.first_rows(src, ["push_ts", "push_id"], n, pos_col="pos")
    return top.select(F.col("pos").cast("bigint"), "push_id", "push_ts")


def first_pushes_sql(n: int = 10) -> str:
    return (
        "SELECT pos, push_id, push_ts FROM (SELECT (row_number() OVER (ORDER BY push_ts, push_id) - 1)::BIGINT AS pos, "
        f"push_id, push_ts FROM push_events) WHERE pos < {int(n)}"
    )


FIRST_PUSHES_SQL = first_pushes_sql()


def fastest_pushes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` smallest latencies (duplicates kept), ranked from 1."""
    src = pushes(spark, folder).where(F.col("latency_ms").isNotNull()).select("push_id", "latency_ms")
    top = ordering.bottom_k(src, "latency_ms", k, tie_break=["push_id"], rank_col="rank")
    return top.select(F.col("rank").cast("int"), "push_id", "latency_ms")


def slowest_pushes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest latencies (duplicates kept), ranked from 1."""
    src = pushes(spark, folder).where(F.col("latency_ms").isNotNull()).select("push_id", "latency_ms")
    top = ordering.top_k(src, "latency_ms", k, tie_break=["push_id"], rank_col="rank")
    return top.select(F.col("rank").cast("int"), "push_id", "latency_ms")


def ranked_latency_sql(direction: str, k: int = 10) -> str:
    return (
        "SELECT rank, push_id, latency_ms FROM (SELECT row_number() OVER (ORDER BY latency_ms "
        f"{direction}, push_id)::INTEGER AS rank, push_id, latency_ms FROM push_events WHERE latency_ms IS NOT NULL) "
        f"WHERE rank <= {int(k)}"
    )


FASTEST_PUSHES_SQL = ranked_latency_sql("ASC")
SLOWEST_PUSHES_SQL = ranked_latency_sql("DESC")


def assign_push_batches(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Batch number of every row when the (push_ts, push_id)-ordered rows are cut
    into ``n`` contiguous near-equal batches, larger ones last."""
    src = pushes(spark, folder).select("push_id", "push_ts")
    return ordering.assign_batches(src, ["push_ts", "push_id"], n).select("push_id", "batch")


def assign_push_batches_sql(n: int = 8) -> str:
    return (
        f"SELECT push_id, ((row_number() OVER (ORDER BY push_ts, push_id) * {int(n)} - 1) // count(*) OVER ())::INTEGER AS batch "
        "FROM push_events"
    )


ASSIGN_PUSH_BATCHES_SQL = assign_push_batches_sql()


# Sampling and estimates ---------------------------------------------------------


def sample_pushes_bernoulli(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows whose key hash falls below ``fraction``; copies go together."""
    return sampling.sample_bernoulli(pushes(spark, folder), "push_id", fraction, seed)


def sample_bernoulli_sql(fraction: float = 0.01, seed: int = 42) -> str:
    return f"SELECT * FROM push_events WHERE {hash_sql('push_id', seed)} < {float(fraction)!r}"


SAMPLE_PUSHES_BERNOULLI_SQL = sample_bernoulli_sql()


def sample_pushes_poisson(spark: SparkSession, folder: str, fraction: float = 1.5, seed: int = 42) -> DataFrame:
    """Sample with replacement: (push_id, copy) for each of a row's Poisson copies."""
    return sampling.sample_poisson(pushes(spark, folder).select("push_id"), "push_id", fraction, seed)


def sample_poisson_sql(fraction: float = 1.5, seed: int = 42) -> str:
    cdf = ", ".join(repr(v) for v in poisson_cdf(float(fraction)))
    return (
        "SELECT push_id, unnest(range(c))::INTEGER AS copy FROM (SELECT push_id, "
        f"len(list_filter([{cdf}], lambda x: x <= {hash_sql('push_id', seed)})) AS c FROM push_events) WHERE c > 0"
    )


SAMPLE_PUSHES_POISSON_SQL = sample_poisson_sql()


def sample_pushes_exact(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct pushes: the smallest key hashes, ties by push_id."""
    return sampling.sample_exact(pushes(spark, folder).select("push_id"), "push_id", n, seed)


def sample_exact_sql(n: int = 100, seed: int = 42) -> str:
    return (
        f"SELECT push_id, {hash_sql('push_id', seed)} AS u FROM (SELECT DISTINCT push_id FROM push_events) "
        f"ORDER BY u, push_id LIMIT {int(n)}"
    )


SAMPLE_PUSHES_EXACT_SQL = sample_exact_sql()


def push_count_approx(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42, confidence: float = 0.95
) -> DataFrame:
    """Row-count estimate from a repeatable sample: (estimate, low, high, confidence)."""
    sampled = sampling.sample_bernoulli(pushes(spark, folder).select("push_id"), "push_id", fraction, seed)
    return agg.count_approx(sampled, fraction, confidence)


def estimate_sql(select_k: str, group: str, fraction: float, confidence: float) -> str:
    z = agg.normal_quantile(confidence)
    f = float(fraction)
    return (
        f"SELECT {group}k / {f!r} AS estimate, greatest(k / {f!r} - {z!r} * sqrt(k * {1 - f!r}) / {f!r}, 0.0) AS low, "
        f"k / {f!r} + {z!r} * sqrt(k * {1 - f!r}) / {f!r} AS high FROM ({select_k})"
    )


PUSH_COUNT_APPROX_SQL = (
    estimate_sql(f"SELECT count(*) AS k FROM push_events WHERE {hash_sql('push_id', 42)} < 0.01", "", 0.01, 0.95)
    .replace(" FROM (", ", 0.95 AS confidence FROM (", 1)
)


def category_count_approx(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42, confidence: float = 0.95
) -> DataFrame:
    """Per normalized category count estimates from the same repeatable sample."""
    src = pushes(spark, folder).select("push_id", normalize_code("category").alias("category"))
    sampled = sampling.sample_bernoulli(src, "push_id", fraction, seed)
    return agg.count_by_value_approx(sampled, "category", fraction, confidence)


CATEGORY_COUNT_APPROX_SQL = estimate_sql(
    f"SELECT {norm_sql('category')} AS category, count(*) AS k FROM push_events WHERE {hash_sql('push_id', 42)} < 0.01 GROUP BY 1",
    "category, ",
    0.01,
    0.95,
)


def distinct_devices_approx(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog estimate of distinct devices next to the exact count."""
    return agg.count_distinct_approx(pushes(spark, folder).select("device_id"), "device_id", rsd, with_exact=True)
