"""Exact arithmetic on timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a wall-clock time, whatever the session's time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
