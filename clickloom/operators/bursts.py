"""Burst detection: find runs of matching events within a deadline set by their first event.

The start of a burst depends on the end of the previous one, so bursts cannot be expressed as fixed windows.
Each key's events are aggregated per second and split into time blocks. Each block precomputes the end of its
last burst for every possible carryover from the previous block, and a short sequential scan over these results
resolves the actual carryover of every block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from clickloom.functions.times import HOUR, floor_to, is_safe_epoch, time_between
from clickloom.operators.ordered import nearest, with_following
from clickloom.operators.sequences import EVENT_ORDER
from clickloom.workspace import materialize


def detect_bursts(
    events: DataFrame,
    keys: Sequence[str],
    is_hit: Column,
    duration: int,
    threshold: int,
    block_length: int = HOUR,
) -> DataFrame:
    """Return bursts of more than ``threshold`` events as the keys, ``first_time``, ``last_time`` and ``cnt``.

    In event order, an event matching ``is_hit`` starts a burst if none is open, with a deadline ``duration``
    seconds later. Hits up to and including the deadline belong to the burst. Any non-matching event in that
    interval discards the burst.
    """
    block_size = max(block_length, duration + 1)
    current_block = floor_to("second", block_size)
    previous_block = floor_to(col("second") - duration, block_size)
    # Array size is bounded: at most one entry per second of the block and of the `duration` seconds after it.
    blocks = materialize(
        _count_hits_per_second(
            events.where(is_safe_epoch("epoch_s")),
            keys,
            coalesce(is_hit, lit(False)),
            duration,
        )
        .withColumn(
            "block", explode(sequence(previous_block, current_block, lit(block_size)))
        )
        .groupBy(*keys, "block")
        .agg(
            sort_array(collect_list(struct("second", "until", "cnt"))).alias("seconds")
        )
        .where(
            (_array_sum(col("seconds.cnt")) > threshold)
            | _crosses_block_end(col("block") + block_size)
        ),
        "burst-blocks",
    )
    seconds = col("seconds")
    block_end = col("block") + block_size
    carryover_end = coalesce("covered", col("block") - 1)

    def append_burst_start(acc: Column, index: Column) -> Column:
        previous_end = coalesce(
            get(seconds, try_element_at(acc, lit(-1)))["until"], carryover_end
        )
        is_burst_start = seconds[index]["second"].between(
            previous_end + 1, block_end - 1
        )
        return when(is_burst_start, array_append(acc, index)).otherwise(acc)

    start_indices = aggregate(
        sequence(lit(0), size(seconds) - 1),
        array().cast("array<int>"),
        append_burst_start,
    )

    def get_burst_seconds(start: Column) -> Column:
        return F.filter(
            F.slice(seconds, start + 1, duration + 1),
            lambda s: s["second"] <= seconds[start]["until"],
        )

    burst = col("burst")
    return (
        blocks.where(_array_sum(seconds["cnt"]) > threshold)
        .join(
            _compute_block_carryover(blocks, keys, duration, block_size),
            [*keys, "block"],
            "left",
        )
        .select(
            *keys, explode(transform(start_indices, get_burst_seconds)).alias("burst")
        )
        .where(burst[0]["until"] == burst[0]["second"] + duration)
        .select(
            *keys,
            burst[0]["second"].alias("first_time"),
            array_max(burst["second"]).alias("last_time"),
            _array_sum(burst["cnt"]).alias("cnt"),
        )
        .where(col("cnt") > threshold)
    )


def _count_hits_per_second(
    events: DataFrame, keys: Sequence[str], is_hit: Column, duration: int
) -> DataFrame:
    """Count hits per key and second. ``until`` is the last second covered by a burst starting at that second.

    Hits followed by a non-matching event in the same second are dropped, as they can only belong to discarded bursts.
    """
    second = col("epoch_s")
    interrupted_at = col("interrupted")
    return (
        with_following(
            events, keys, EVENT_ORDER, interrupted=nearest(when(~is_hit, second))
        )
        .where(is_hit & ~interrupted_at.eqNullSafe(second))
        .groupBy(*keys, second.alias("second"))
        .agg(
            count("*").alias("cnt"),
            F.min(least(second + duration, interrupted_at - 1)).alias("until"),
        )
    )


def _compute_block_carryover(
    blocks: DataFrame, keys: Sequence[str], duration: int, block_size: int
) -> DataFrame:
    """Return the last second ``covered`` by earlier bursts, for each block that an earlier burst may extend into."""
    block_end = col("block") + block_size

    def extend_coverage(covered_until: Column, entry: Column) -> Column:
        return when(
            entry["second"].between(covered_until + 1, block_end - 1), entry["until"]
        ).otherwise(covered_until)

    def compute_last_burst_end(carryover_seconds: Column) -> Column:
        return aggregate(
            "seconds", col("block") - 1 + carryover_seconds, extend_coverage
        )

    def append_carryover(acc: Column, transition: Column) -> Column:
        covered_until = try_element_at(acc, lit(-1))["covered"]
        offset = greatest(
            time_between(transition["block"], covered_until + 1), lit(0)
        ).cast("int")
        carryover = struct(
            (transition["block"] + block_size).alias("block"),
            transition["exits"][offset].alias("covered"),
        )
        return array_append(acc, carryover)

    transition = struct(
        "block",
        transform(sequence(lit(0), lit(duration)), compute_last_burst_end).alias(
            "exits"
        ),
    )
    empty_carryovers = array().cast("array<struct<block: bigint, covered: bigint>>")
    # The collected list has at most one transition per block, regardless of the key's event count.
    return (
        blocks.where(_crosses_block_end(block_end))
        .groupBy(*keys)
        .agg(sort_array(collect_list(transition)).alias("crossings"))
        .select(
            *keys, inline(aggregate("crossings", empty_carryovers, append_carryover))
        )
    )


def _crosses_block_end(block_end: Column) -> Column:
    return exists(
        "seconds",
        lambda entry: (entry["second"] < block_end) & (entry["until"] >= block_end),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
