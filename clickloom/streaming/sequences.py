"""Per-key event pattern matching on watermarked streams with ``epoch_s`` and ``seq`` columns.

Events are buffered in state until the watermark passes them, so they are matched in event-time order regardless
of arrival order. Each pattern has a bounded lookback or lookahead from its *anchor*, the event that it emits.
A key's history can therefore be partitioned into time slices that are matched independently, each with a copy
of the neighboring events in that range. This spreads a hot key's backlog across all shards.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode
from pyspark.sql.types import StructType

from clickloom.functions.predicates import is_true
from clickloom.functions.times import floor_to
from clickloom.streaming.shards import Shard, StatefulStep, apply_stateful_step

# Shorter slices distribute a hot key more evenly but replicate more events.
LOOKBACKS_PER_SLICE = 4
MIN_SLICE_SECONDS = 10


def match_adjacent_within(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    within: int,
    num_shards: int,
) -> DataFrame:
    """Emit each ``then`` event whose key's previous event matches ``first`` and is under ``within`` seconds earlier.

    Returns the columns of the ``then`` event plus ``first_time``.
    """

    def match_events(new_events: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        pdf, group_ids = _merge_in_event_order(new_events, shard, keys)
        times = pdf.epoch_s.to_numpy()
        prev_index = np.arange(len(pdf)) - 1
        follows_first = (
            (prev_index >= 0)
            & (group_ids[prev_index] == group_ids)
            & pdf.is_first.to_numpy()[prev_index]
        )
        is_match = follows_first & (times - times[prev_index] < within)
        return pdf.assign(first_time=times[prev_index])[
            _finalize_anchors(pdf, shard, within) & is_match
        ]

    sliced_df = _assign_time_slices(
        events.withColumn("is_first", is_true(first)), anchor=then, reach=within - 1
    )
    return _run_matcher(
        events, sliced_df, keys, num_shards, match_events, "first_time bigint"
    )


def match_after_run(
    events: DataFrame,
    keys: Sequence[str],
    repeated: Column,
    then: Column,
    min_run_length: int,
    within: int,
    num_shards: int,
) -> DataFrame:
    """Emit each ``then`` event that directly follows at least ``min_run_length`` consecutive ``repeated`` events.

    Only events with the same key and less than ``within`` seconds earlier count. Returns the columns of the
    ``then`` event plus ``run_length``, the number of counted events, and ``first_time``, the time of the earliest.
    """

    def match_events(new_events: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        pdf, group_ids = _merge_in_event_order(new_events, shard, keys)
        times = pdf.epoch_s.to_numpy()
        index = np.arange(len(pdf))
        continues_run = (
            group_ids[index - 1] == group_ids
        ) & pdf.is_repeated.to_numpy()[index - 1]
        positions = to_monotonic_positions(times, continues_run, within)
        run_start = np.searchsorted(positions, positions - within, side="right")
        runs = pdf.assign(first_time=times[run_start], run_length=index - run_start)
        return runs[
            _finalize_anchors(pdf, shard, within) & (runs.run_length >= min_run_length)
        ]

    sliced_df = _assign_time_slices(
        events.withColumn("is_repeated", is_true(repeated)),
        anchor=then,
        reach=within - 1,
    )
    return _run_matcher(
        events,
        sliced_df,
        keys,
        num_shards,
        match_events,
        "first_time bigint, run_length bigint",
    )


def match_followed_within(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    within: int,
    num_shards: int,
) -> DataFrame:
    """Emit every ``first`` event once, as soon as it is either followed by a ``then`` event or times out.

    Returns the columns of the ``first`` event plus ``followed`` and ``decided_time``: the time of the key's next
    ``then`` event if it occurs less than ``within`` seconds later, otherwise the expired deadline.
    """

    def match_events(new_events: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        pdf, group_ids = _merge_in_event_order(new_events, shard, keys)
        times = pdf.epoch_s.to_numpy()
        index = np.arange(len(pdf))
        then_indices = np.flatnonzero(pdf.is_then)
        next_then = np.append(then_indices, 0)[
            np.searchsorted(then_indices, index, side="right")
        ]
        followed = (
            (next_then > index)
            & (group_ids[next_then] == group_ids)
            & (times[next_then] - times < within)
        )
        deadlines = np.where(followed, times[next_then] + 1, times + within)

        is_pending = pdf.is_anchor & (deadlines > shard.watermark)
        is_retained = is_pending | (pdf.is_then & (times >= shard.watermark))
        shard.keep(
            pdf.assign(is_anchor=is_pending)[is_retained],
            due=np.where(is_pending, deadlines, times + 1)[is_retained],
        )
        return pdf.assign(followed=followed, decided_time=deadlines - followed)[
            pdf.is_anchor & ~is_pending
        ]

    sliced_df = _assign_time_slices(
        events.withColumn("is_then", is_true(then)), anchor=first, reach=1 - within
    )
    candidates_df = sliced_df.where(col("is_anchor") | col("is_then"))
    return _run_matcher(
        events,
        candidates_df,
        keys,
        num_shards,
        match_events,
        "followed boolean, decided_time bigint",
    )


def to_monotonic_positions(
    times: np.ndarray, continues_run: np.ndarray, reach: int
) -> np.ndarray:
    """Map sorted runs of events to non-decreasing positions so that one binary search covers all runs.

    Runs are spaced ``reach`` apart. ``continues_run`` flags events in the same run as the previous event.
    """
    gaps = np.diff(times, prepend=times[:1])
    # Within a run, a gap can only be negative because of integer overflow.
    return np.cumsum(
        np.where(continues_run & (gaps >= 0), np.minimum(gaps, reach), reach)
    )


def _assign_time_slices(events: DataFrame, anchor: Column, reach: int) -> DataFrame:
    """Assign each event to a time ``slice``, and replicate it to the slice at ``epoch_s + reach`` if that differs."""
    slice_seconds = max(MIN_SLICE_SECONDS, LOOKBACKS_PER_SLICE * abs(reach))
    primary_slice = floor_to("epoch_s", slice_seconds)
    replica_slice = floor_to(col("epoch_s") + reach, slice_seconds)
    return events.withColumn(
        "slice", explode(array_distinct(array(primary_slice, replica_slice)))
    ).withColumn("is_anchor", is_true(anchor) & (col("slice") == primary_slice))


def _run_matcher(
    events: DataFrame,
    sliced_df: DataFrame,
    keys: Sequence[str],
    num_shards: int,
    matcher: StatefulStep,
    extra_columns_ddl: str,
) -> DataFrame:
    schema = StructType(
        [*events.drop("event_time").schema, *StructType.fromDDL(extra_columns_ddl)]
    )
    return apply_stateful_step(sliced_df, [*keys, "slice"], num_shards, matcher, schema)


def _merge_in_event_order(
    new_events: pd.DataFrame, shard: Shard, keys: Sequence[str]
) -> tuple[pd.DataFrame, np.ndarray]:
    """Merge and sort the shard's buffered and new events, and assign a group ID to each (key, slice) pair."""
    pdf = shard.recall(new_events).sort_values(
        [*keys, "slice", "epoch_s", "seq"], ignore_index=True
    )
    return pdf, np.cumsum(~pdf.duplicated([*keys, "slice"]).to_numpy(dtype=bool))


def _finalize_anchors(pdf: pd.DataFrame, shard: Shard, within: int) -> pd.Series:
    """Return a mask of the anchors that the watermark has just passed, and buffer events still needed for lookback."""
    is_pending = pdf.is_anchor & (pdf.epoch_s >= shard.watermark)
    is_retained = pdf.epoch_s + within > shard.watermark
    deadlines = pdf.epoch_s + np.where(is_pending, 1, within)
    shard.keep(
        pdf.assign(is_anchor=is_pending)[is_retained], due=deadlines[is_retained]
    )
    return pdf.is_anchor & ~is_pending
