"""Two-step pattern matching over each key's events. Each match is one row, with a struct per step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickloom.functions.times import time_between
from clickloom.operators.ordered import nearest, with_following, with_preceding

EVENT_ORDER = ("epoch_s", "seq")
ARRIVAL_ORDER = ("seq",)


def match_adjacent(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Match each ``first`` event immediately followed by a ``then`` event with the same key. Matches may overlap.

    Returns the keys and the structs ``first`` and ``then``, which hold the non-key columns of the two events.
    """
    event = _non_key_struct(events, keys)
    previous = nearest(struct(first.alias("starts"), event.alias("event")))
    return (
        with_preceding(events, keys, order, previous=previous)
        .where(col("previous.starts") & then)
        .select(*keys, col("previous.event").alias("first"), event.alias("then"))
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Match each ``first`` event to the key's next ``then`` event, skipping other events (a forward as-of join).

    Returns the keys and the structs ``first`` and ``then``; ``then`` is null if no such event follows.
    """
    event = _non_key_struct(events, keys)
    return (
        with_following(
            events.where(first | then), keys, order, then=nearest(when(then, event))
        )
        .where(first)
        .select(*keys, event.alias("first"), "then")
    )


def elapsed_time(time_col: str = "epoch_s") -> Column:
    """Return the time between the two steps of a match, or null if there is no second step."""
    return time_between(col("first")[time_col], col("then")[time_col])


def is_matched_within(limit: int, time_col: str = "epoch_s") -> Column:
    """Return whether the second step of a match exists and occurs less than ``limit`` after the first."""
    return coalesce(elapsed_time(time_col) < limit, lit(False))


def _non_key_struct(events: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in events.columns if name not in keys))
