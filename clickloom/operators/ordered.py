"""Skew-resistant running aggregates over the preceding or following rows of each key.

A window partitioned only by key would sort all rows of a hot key, such as a bot, in a single task. Instead, hot
keys are split into range buckets, the window runs within each bucket, and its result is combined with the partial
aggregates of the buckets earlier in the scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from clickloom.operators.skew import bucketize_hot_keys


@dataclass(frozen=True)
class ScanAggregate:
    """An aggregate over consecutive rows that can be computed by combining partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def nearest(value: Column) -> ScanAggregate:
    """Build an aggregate for the non-null ``value`` closest to the current row, or null if there is none."""
    return ScanAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


def max_aggregate(value: Column) -> ScanAggregate:
    """Build an aggregate for the maximum ``value``, or null if there is none."""
    return ScanAggregate(value, F.max, greatest)


def total(value: Column) -> ScanAggregate:
    """Build an aggregate for the sum of ``value``, or null if there is none."""
    return ScanAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **summaries: ScanAggregate
) -> DataFrame:
    """Add a column for each aggregate in ``summaries``, computed over the preceding rows with the same key.

    ``order`` must name non-null integer columns. If ``keys`` is empty, the whole input is treated as one sequence.
    The input is scanned more than once, so materialize it first if it is expensive to compute.
    """
    return _scan(rows, keys, order, summaries, forward=True)


def with_following(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **summaries: ScanAggregate
) -> DataFrame:
    """Like :func:`with_preceding`, but aggregate over the following rows with the same key."""
    return _scan(rows, keys, order, summaries, forward=False)


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summaries: dict[str, ScanAggregate],
    forward: bool,
) -> DataFrame:
    direction, last_by = (asc, max_by) if forward else (desc, min_by)

    def build_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, order_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def build_running_aggs(partition_cols: Sequence[str]) -> dict[str, Column]:
        return {
            name: agg.aggregate(agg.value).over(build_window(partition_cols, order))
            for name, agg in summaries.items()
        }

    def aggregate_bucket(agg: ScanAggregate) -> Column:
        if agg.depends_on_order:
            return last_by(agg.value, when(agg.value.isNotNull(), struct(*order)))
        return agg.aggregate(agg.value)

    bucketed_df = bucketize_hot_keys(rows, keys, order)
    if bucketed_df is None:
        return rows.withColumns(build_running_aggs(keys))

    prior_buckets_window = build_window([*keys, "_hot_key"], ["_piece"])
    carryover_cols = (
        agg.aggregate(col(name)).over(prior_buckets_window).alias(name)
        for name, agg in summaries.items()
    )
    join_key = struct("_piece", *keys)
    carryover_df = (
        bucketed_df.where(col("_hot_key").isNotNull())
        .groupBy("_piece", *keys)
        .agg(
            F.max("_hot_key").alias("_hot_key"),
            *(aggregate_bucket(agg).alias(name) for name, agg in summaries.items())
        )
        .select(join_key.alias("_owner"), struct(*carryover_cols).alias("_far"))
    )
    # The broadcast has one row per bucket, so it is bounded by the sample size regardless of the input size.
    return (
        bucketed_df.withColumns(build_running_aggs([*keys, "_piece"]))
        .join(broadcast(carryover_df), join_key == col("_owner"), "left")
        .withColumns(
            {
                name: agg.combine(col(name), col("_far")[name])
                for name, agg in summaries.items()
            }
        )
        .drop("_hot_key", "_piece", "_owner", "_far")
    )
