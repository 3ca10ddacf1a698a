"""Applying a change feed (upserts and deletes) to a keyed table.

The changes of one key reduce to a summary built only from ``max`` and
``max_by`` over the change order:

* the order of its last delete,
* the order of its last change and whether that change was a delete,
* for every field, its last non-null value and that value's order.

Merging summaries is again ``max``/``max_by``, which is associative, commutative
and idempotent.  So the same summary serves a batch merge, a day-by-day merge
and a stream whose batches arrive in any order or are replayed after a
restart: the result only depends on the set of changes seen.

The summary is then applied to the current row: a key whose last change is a
delete is absent; otherwise each field takes its last non-null value when that
value came after the last delete, else the current value when there was no
delete, else null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import java_trim

ORDER = "_q_ord"


def is_delete(op: Column | str) -> Column:
    """'delete' in any case and with surrounding white space; anything else upserts."""
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(java_trim(c)) == F.lit("delete")


def summarize_changes(
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    order_by: Sequence[str],
    op: str = "op",
    time_col: str = "changed_at",
) -> DataFrame:
    """One summary row per key (see the module docstring)."""
    ordc = F.struct(*[F.col(o) for o in order_by])
    prepared = changes.select(
        key, *fields, time_col, ordc.alias(ORDER), is_delete(op).alias("_q_del")
    )
    aggs = [
        F.max(F.when(F.col("_q_del"), F.col(ORDER))).alias("_q_last_del"),
        F.max(ORDER).alias("_q_last"),
        F.max_by(F.struct(F.col("_q_del").alias("d"), F.col(time_col).alias("t")), F.col(ORDER)).alias("_q_tail"),
    ]
    for f in fields:
        o = F.when(F.col(f).isNotNull(), F.col(ORDER))
        aggs.append(F.max(o).alias(f"_q_o_{f}"))
        aggs.append(F.max_by(F.col(f), o).alias(f"_q_v_{f}"))
    return prepared.groupBy(key).agg(*aggs)


def merge_summaries(summaries: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Merge several summary rows of one key into one (order-free, idempotent)."""
    aggs = [
        F.max("_q_last_del").alias("_q_last_del"),
        F.max("_q_last").alias("_q_last"),
        F.max_by("_q_tail", "_q_last").alias("_q_tail"),
    ]
    for f in fields:
        aggs.append(F.max(f"_q_o_{f}").alias(f"_q_o_{f}"))
        aggs.append(F.max_by(f"_q_v_{f}", f"_q_o_{f}").alias(f"_q_v_{f}"))
    return summaries.groupBy(key).agg(*aggs)


def apply_summary(
    current: DataFrame,
    summary: DataFrame,
    key: str,
    fields: Sequence[str],
    time_col: str = "updated_at",
) -> DataFrame:
    """The table after the summarized changes, in ``current``'s column order.

    One full join reads both sides once and shuffles them between tasks; neither
    the changes nor the table's keys pass through the driver, however often a
    table is merged.
    """
    s = summary.withColumnRenamed(key, "_q_key")
    return _apply(current.join(s, current[key] == s["_q_key"], "full"), current.columns, key, fields, time_col)


def _apply(joined: DataFrame, columns: Sequence[str], key: str, fields: Sequence[str], time_col: str) -> DataFrame:
    changed = F.col("_q_last").isNotNull()
    no_delete = F.col("_q_last_del").isNull()
    out_cols = []
    for name in columns:
        if name == key:
            out_cols.append(F.coalesce(F.col(key), F.col("_q_key")).alias(key))
        elif name in fields:
            after_delete = F.col(f"_q_o_{name}").isNotNull() & (no_delete | (F.col(f"_q_o_{name}") > F.col("_q_last_del")))
            kept = F.when(no_delete, F.col(name))
            out_cols.append(F.when(after_delete, F.col(f"_q_v_{name}")).otherwise(kept).alias(name))
        elif name == time_col:
            out_cols.append(F.when(changed, F.col("_q_tail.t")).otherwise(F.col(name)).alias(name))
        else:
            out_cols.append(F.when(no_delete, F.col(name)).alias(name))
    present = ~changed | ~F.col("_q_tail.d")
    return joined.where(present).select(*out_cols)


def upsert(
    current: DataFrame,
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    order_by: Sequence[str],
    op: str = "op",
    change_time: str = "changed_at",
    time_col: str = "updated_at",
) -> DataFrame:
    """Apply ``changes`` to ``current`` in ``order_by`` order; the latest change wins."""
    summary = summarize_changes(changes, key, fields, order_by, op=op, time_col=change_time)
    return apply_summary(current, summary, key, fields, time_col)
