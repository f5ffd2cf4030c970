"""Measure event-time lag and flag late rows in an out-of-order log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from clickloom.functions.times import time_between
from clickloom.operators.ordered import max_aggregate, with_preceding
from clickloom.operators.sequences import ARRIVAL_ORDER


def with_max_seen_time(events: DataFrame, time_col: str) -> DataFrame:
    """Add ``newest_seen``, the maximum ``time_col`` over all rows that arrived earlier, or null if there is none."""
    return with_preceding(
        events, [], ARRIVAL_ORDER, newest_seen=max_aggregate(col(time_col))
    )


def event_time_lag(time_col: str) -> Column:
    """Return the lag of ``time_col`` behind ``newest_seen``: 0 for in-order rows, null if ``time_col`` is null."""
    return time_between(time_col, greatest("newest_seen", time_col))


def mark_late(events: DataFrame, time_col: str, allowed_lateness: int) -> DataFrame:
    """Add ``late``, which flags rows that lag by more than ``allowed_lateness`` and that a streaming job would drop."""
    is_late = coalesce(event_time_lag(time_col) > allowed_lateness, lit(False))
    return (
        with_max_seen_time(events, time_col)
        .withColumn("late", is_late)
        .drop("newest_seen")
    )
