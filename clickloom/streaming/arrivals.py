"""Streaming rules evaluated in arrival order, so no row is buffered or dropped as late.

The ingestion query pre-aggregates each source batch with batch operators, which split hot keys. The stateful
operators receive only these aggregates. A *hit* is an event that satisfies ``hit_condition``.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, min_by, struct, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickloom.functions.times import floor_div
from clickloom.operators.ordered import max_aggregate, with_following
from clickloom.operators.sequences import ARRIVAL_ORDER
from clickloom.streaming.shards import Shard, apply_stateful_step

# Consecutive ids share a state row. This bounds the row size while still avoiding most Python calls.
KEYS_PER_STATE_ROW = 32

_BOUNDARY_COLUMNS = (
    "seq",
    "first_is_hit",
    "first_second",
    "last_is_hit",
    "last_second",
)
_RUN_COLUMNS = (
    "clock",
    "seq",
    "discards",
    "first_seq",
    "first_time",
    "last_time",
    "cnt",
)


def summarize_batch_boundaries(
    events: DataFrame, key: str, hit_condition: Column
) -> DataFrame:
    """Aggregate a source batch to one row per key, describing its first and last event."""
    event = struct("seq", hit_condition.alias("is_hit"), "epoch_s")
    boundaries = events.groupBy(key).agg(
        F.min(event).alias("first"), F.max(event).alias("last")
    )
    return boundaries.select(key, "first.*", "last.is_hit", "last.epoch_s").toDF(
        key, *_BOUNDARY_COLUMNS
    )


def match_pairs_across_batches(
    boundaries: DataFrame, key: str, within_seconds: int
) -> DataFrame:
    """Find consecutive hits that span two batches, given a stream of :func:`summarize_batch_boundaries` rows.

    The second hit must occur less than ``within_seconds`` after the first. Returns the second hit's ``seq``, the
    integer key, ``first_time`` and ``last_time``. State holds the time of each key's last event, if it was a hit.
    """
    output_columns = ["seq", key, "first_time", "last_time"]

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_hit_times = dict(zip(*state.get)) if state.exists else {}
        pairs = []
        rows = sorted(
            row
            for batch in batches
            for row in zip(
                *(batch[name].tolist() for name in (*_BOUNDARY_COLUMNS, key))
            )
        )
        for (
            seq,
            first_is_hit,
            first_second,
            last_is_hit,
            last_second,
            key_value,
        ) in rows:
            previous_time = last_hit_times.pop(key_value, None)
            if (
                first_is_hit
                and previous_time is not None
                and first_second < previous_time + within_seconds
            ):
                pairs.append((seq, key_value, previous_time, first_second))
            if last_is_hit:
                last_hit_times[key_value] = last_second
        if last_hit_times:
            state.update((list(last_hit_times), list(last_hit_times.values())))
        else:
            state.remove()
        if pairs:
            yield pd.DataFrame(pairs, columns=output_columns)

    grouped = boundaries.select(
        key, *_BOUNDARY_COLUMNS, floor_div(key, KEYS_PER_STATE_ROW).alias("block")
    ).groupBy("block")
    output_schema = ", ".join(f"{name} bigint" for name in output_columns)
    state_schema = "keys array<bigint>, seconds array<bigint>"
    return grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def aggregate_runs_per_clock(
    events: DataFrame, key: str, hit_condition: Column
) -> DataFrame:
    """Aggregate events to one row per key and ``clock`` value. No burst can close while the clock is unchanged.

    ``discards`` is true if a non-hit discards the open burst. The hit statistics cover hits after the last non-hit.
    """
    flagged = with_following(
        events,
        [key, "clock"],
        ARRIVAL_ORDER,
        undone=max_aggregate(when(~hit_condition, 1)),
    )
    hit_seq = when(hit_condition, col("seq"))
    return (
        flagged.where(col("undone").isNull())
        .groupBy(key, "clock")
        .agg(
            F.min("seq").alias("seq"),
            bool_or(~hit_condition).alias("discards"),
            F.min(hit_seq).alias("first_seq"),
            min_by("epoch_s", hit_seq).alias("first_time"),
            max_by("epoch_s", hit_seq).alias("last_time"),
            count(hit_seq).alias("cnt"),
        )
        .fillna(0)
    )


def detect_bursts_by_arrival(
    runs: DataFrame, key: str, closing_delay: int, threshold: int, num_shards: int
) -> DataFrame:
    """Emit bursts of more than ``threshold`` hits from watermarked :func:`aggregate_runs_per_clock` rows.

    A burst is emitted when it closes, which is when the clock next advances to at least ``closing_delay`` after its
    first hit. Returns the key, ``first_seq``, ``first_time``, ``last_time`` and ``cnt``.
    """

    def get_close_time(burst: dict) -> int:
        return max(burst["clock"] + 1, burst["first_time"] + closing_delay)

    # An open burst is stored in state as a run, so replaying that run reopens it.
    def process_shard(new_rows: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        open_bursts, closed_bursts = {}, []
        for run in (
            shard.recall(new_rows).sort_values(["clock", "seq"]).to_dict("records")
        ):
            burst = open_bursts.pop(run[key], None)
            if burst and run["clock"] >= get_close_time(burst):
                closed_bursts.append(burst)
            elif burst and not run["discards"]:
                run = burst | {
                    "last_time": run["last_time"],
                    "cnt": burst["cnt"] + run["cnt"],
                }
            if run["cnt"]:
                open_bursts[run[key]] = run
        closed_bursts += [
            burst
            for burst in open_bursts.values()
            if get_close_time(burst) <= shard.watermark
        ]
        pending_bursts = [
            burst
            for burst in open_bursts.values()
            if get_close_time(burst) > shard.watermark
        ]
        shard.keep(
            pd.DataFrame(pending_bursts),
            due=pd.Series(map(get_close_time, pending_bursts)),
        )
        return pd.DataFrame(
            [burst for burst in closed_bursts if burst["cnt"] > threshold]
        )

    runs = runs.select(key, *_RUN_COLUMNS, "event_time")
    return apply_stateful_step(
        runs,
        [key],
        num_shards,
        process_shard,
        runs.select("first_seq", key, "first_time", "last_time", "cnt").schema,
    )
