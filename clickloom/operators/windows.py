"""Sliding-window aggregates whose cost does not grow with the number of overlapping windows.

``pyspark.sql.functions.window`` copies each event into every window that contains it: 17,280 copies for a one-day
window with a five-second slide. This module instead represents an event as a *span*: a row whose values apply to
the windows ending at ``first_end`` through ``last_end``. A running sum over the span boundaries produces
*disjoint spans* of windows with equal totals, and only those are exploded into one row per window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from clickloom.functions.times import SlidingWindow, floor_to, is_safe_epoch
from clickloom.workspace import get_shuffle_partitions, estimate_num_tasks

# Each running sum covers this many windows, or one window length if that is larger, so that a key's history is
# distributed across many tasks.
WINDOWS_PER_BLOCK = 1024


def to_spans(
    events: DataFrame,
    keys: Sequence[str],
    seconds: Column | str,
    window: SlidingWindow,
    **values: Column,
) -> DataFrame:
    """Convert each event to a span that adds ``values``, by default ``cnt = 1``, to all of its windows."""
    return events.select(
        *keys,
        window.first_end(seconds).alias("first_end"),
        window.last_end(seconds).alias("last_end"),
        *(value.alias(name) for name, value in (values or {"cnt": lit(1)}).items()),
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the spans with the same key and window range. Spark does most of this map-side, before the shuffle."""
    sum_exprs = (F.sum(name).alias(name) for name in _get_value_columns(spans, keys))
    return spans.groupBy(*keys, "first_end", "last_end").agg(*sum_exprs)


def clip_spans(
    spans: DataFrame,
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Clip spans to the windows that end between ``first`` and ``last``, inclusive."""
    bounds = {
        "first_end": greatest("first_end", lit(first)),
        "last_end": least("last_end", lit(last)),
    }
    return spans.withColumns(bounds).where(col("first_end") <= col("last_end"))


def _to_disjoint_spans(
    merged_spans: DataFrame, keys: Sequence[str], window: SlidingWindow, num_tasks: int
) -> DataFrame:
    """Convert overlapping spans to disjoint spans with summed values. Windows that no span covers are omitted."""
    value_cols = _get_value_columns(merged_spans, keys)
    block_length = window.slide * max(window.overlap, WINDOWS_PER_BLOCK)
    start_edge = struct(col("first_end").alias("edge"), lit(1).alias("sign"))
    end_edge = struct(
        (col("last_end") + window.slide).alias("edge"), lit(-1).alias("sign")
    )
    # Repartition explicitly: AQE would size these tasks by their input, which can be a tiny fraction of their output.
    edges = (
        _split_spans_by_block(merged_spans, block_length, window)
        .repartition(num_tasks, *keys, "block")
        .select(*keys, "block", *value_cols, inline(array(start_edge, end_edge)))
    )

    window_spec = Window.partitionBy(*keys, "block").orderBy("edge")
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        edges.select(
            *keys,
            col("edge").alias("first_end"),
            (lead("edge").over(window_spec) - window.slide).alias("last_end"),
            F.sum("sign").over(cumulative_spec).alias("open_spans"),
            *(
                F.sum(col("sign") * col(name)).over(cumulative_spec).alias(name)
                for name in value_cols
            ),
        )
        .where((col("open_spans") > 0) & (col("first_end") <= col("last_end")))
        .drop("open_spans")
    )


def _split_spans_by_block(
    spans: DataFrame, block_length: int, window: SlidingWindow
) -> DataFrame:
    """Split spans at every multiple of ``block_length`` seconds; ``block`` is the start time of each part's block."""
    block_starts = sequence(
        floor_to("first_end", block_length),
        floor_to("last_end", block_length),
        lit(block_length),
    )
    return spans.withColumn("block", explode(block_starts)).withColumns(
        {
            "first_end": greatest("first_end", "block"),
            "last_end": least("last_end", col("block") + (block_length - window.slide)),
        }
    )


def _explode_windows(spans: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode spans into one row for each ``window_end`` they cover."""
    window_ends = explode(sequence("first_end", "last_end", lit(window.slide)))
    return spans.select(window_ends.alias("window_end"), *_get_value_columns(spans, []))


def _estimate_output_rows(
    spans: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> int:
    """Estimate the row count of :func:`sum_spans`. A key's spans within one window length cover nearly the same windows."""
    distinct_key_periods = approx_count_distinct(
        xxhash64(*keys, floor_to("first_end", window.size))
    )
    return spans.agg(distinct_key_periods).first()[0] * window.overlap


def sum_spans(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    many_keys: bool = False,
) -> DataFrame:
    """Return ``window_end``, the keys and the sum of each value column, for every window that a span covers.

    Set ``many_keys`` when the output can be far larger than the input. An extra pass then estimates the output size
    and picks enough partitions for each to be sorted in memory, which a downstream ranking needs.
    """
    spark = spans.sparkSession
    num_tasks = (
        estimate_num_tasks(spark, _estimate_output_rows(spans, keys, window))
        if many_keys
        else get_shuffle_partitions(spark)
    )
    return _explode_windows(
        _to_disjoint_spans(merge_spans(spans, keys), keys, window, num_tasks), window
    )


def sliding_counts(
    events: DataFrame,
    keys: Sequence[str],
    seconds: Column | str,
    window: SlidingWindow,
    many_keys: bool = False,
) -> DataFrame:
    """Count events per key and window, returning ``window_end``, the keys and ``cnt``. Empty windows are omitted."""
    return sum_spans(to_spans(events, keys, seconds, window), keys, window, many_keys)


def deduplicate_spans(
    spans: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Trim single-event spans so that ``cnt`` sums to the distinct count of ``distinct_col`` per window.

    Each occurrence of a value covers only the windows that its previous occurrence does not. Occurrences within
    one slide are deduplicated, which bounds the row count even for heavily skewed values.
    """
    prev_last_end = lag("last_end").over(
        Window.partitionBy(*keys, distinct_col).orderBy("last_end")
    )
    return (
        spans.distinct()
        .withColumn("first_end", greatest("first_end", prev_last_end + window.slide))
        .drop(distinct_col)
    )


def sliding_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    seconds: Column | str,
    window: SlidingWindow,
    **aggregates: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Compute any mergeable aggregates per key and window, such as maxima or sketches.

    Each aggregate is a pair: the expression that computes a partial aggregate for one slide, and the function that
    merges the partials, as in ``latest=(F.max("epoch_s"), F.max)``. Every partial aggregate is copied to each of
    its windows, so prefer :func:`sum_spans` for sums over heavily overlapping windows.
    """
    slide_aggregates = (
        events.groupBy(*keys, window.first_end(seconds).alias("first_end"))
        .agg(
            *(
                partial_expr.alias(name)
                for name, (partial_expr, _) in aggregates.items()
            )
        )
        .withColumn("last_end", col("first_end") + (window.size - window.slide))
    )
    merge_exprs = (
        merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items()
    )
    return (
        _explode_windows(slide_aggregates, window)
        .groupBy("window_end", *keys)
        .agg(*merge_exprs)
    )


def trailing_counts(
    events: DataFrame, keys: Sequence[str], time_col: str, length: int
) -> DataFrame:
    """Count events per key and distinct ``time_col`` value ``t``: ``cnt`` at ``t``, ``trailing`` in ``(t - length, t]``."""
    block_length = 10 * length
    event_block = floor_to(time_col, block_length)
    block_starts = sequence(
        event_block,
        floor_to(col(time_col) + length - 1, block_length),
        lit(block_length),
    )
    window_spec = Window.partitionBy(*keys, "block").orderBy(time_col)

    # Spark recomputes a sliding frame for every row but updates a growing one incrementally, so subtract two running sums.
    def cumulative_count(offset: int) -> Column:
        return coalesce(
            F.sum("cnt").over(
                window_spec.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    return (
        events.where(is_safe_epoch(time_col))
        .groupBy(*keys, time_col)
        .agg(count("*").alias("cnt"))
        .withColumn("block", explode(block_starts))
        .withColumn("trailing", cumulative_count(0) - cumulative_count(-length))
        .where(col("block") == event_block)
        .drop("block")
    )


def _get_value_columns(spans: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in spans.columns if name not in (*keys, "first_end", "last_end")
    ]
