"""Structured Streaming versions of the incremental jobs."""

from quarry.streaming.incremental import (
    DAILY_PUSH_COUNTS,
    PEOPLE_CHANGES,
    WORD_COUNT,
    device_sessions,
    run_daily_push_counts,
    run_device_sessions,
    run_people_changes,
    run_word_count,
    start_daily_push_counts,
    start_device_sessions,
    start_people_changes,
    start_word_count,
)

__all__ = [
    "DAILY_PUSH_COUNTS",
    "PEOPLE_CHANGES",
    "WORD_COUNT",
    "device_sessions",
    "run_daily_push_counts",
    "run_device_sessions",
    "run_people_changes",
    "run_word_count",
    "start_daily_push_counts",
    "start_device_sessions",
    "start_people_changes",
    "start_word_count",
]
