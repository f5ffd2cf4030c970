"""Assign row numbers to streaming events per key and day.

A built-in streaming aggregation keeps one counter per key and day, so a batch reads and writes only the counters it
updates. The batch's events are unioned with the updated counters and numbered by counting back from them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from clickloom.functions.times import MAX_DURATION, day_end
from clickloom.operators.ordered import max_aggregate, total, with_following
from clickloom.operators.sequences import EVENT_ORDER
from clickloom.sinks.versioned import VersionedTable
from clickloom.streaming.feeds import END_OF_INPUT, Feed
from clickloom.streaming.job import StreamingJob


def with_daily_counters(feed: Feed, keys: Sequence[str]) -> DataFrame:
    """Return the feed's rows plus, in update mode, a row with the updated ``counter`` for each key and ``day_end``.

    A day's counters are evicted from state when the watermark reaches the end of that day.
    """
    group_columns = [*keys, "day_end"]
    watermarked = feed.on_window_clock(
        feed.events.select(*group_columns), col("day_end") - 1
    )
    counters = (
        watermarked.groupBy(*group_columns, "event_time")
        .agg(count("*").alias("counter"))
        .drop("event_time")
    )
    trailing_counters = counters.withColumns(dict.fromkeys(EVENT_ORDER, lit(2**63 - 1)))
    return feed.rows.unionByName(trailing_counters, allowMissingColumns=True)


def numbered(
    batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the events in a :func:`with_daily_counters` batch, each with its row ``number`` per key and day."""
    rows = batch.where(col("is_event") | col("counter").isNotNull())
    following_aggregates = {
        "later": total(col("is_event").cast("int")),
        "newest": max_aggregate(col("counter")),
    }
    counter = greatest("counter", "newest")
    return (
        with_following(rows, [*keys, "day_end"], order_by, **following_aggregates)
        .where("is_event")
        .withColumns(
            {"counter": counter, "number": counter - coalesce("later", lit(0))}
        )
        .drop(*following_aggregates)
    )


def foreach_numbered_batch(
    job: StreamingJob,
    name: str,
    feed: Feed,
    keys: Sequence[str],
    utc_offset: int,
    handler: Callable[[DataFrame, int, int], None],
) -> None:
    """Number a feed's events per key and day in event-time order, and call ``handler(events, watermark, batch_id)``.

    If the feed allows out-of-order events, those between the watermark and the clock are buffered in a table,
    because earlier events may still arrive.
    """
    dated_feed = Feed(
        feed.rows.withColumn("day_end", day_end("epoch_s", utc_offset)), feed.disorder
    )
    rows = with_daily_counters(dated_feed, keys)
    schema = ", ".join(map(" ".join, rows.dtypes))
    pending_table = VersionedTable(
        job.spark, job.progress_path(f"{name}_waiting"), schema, keep_history=False
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if pending_table.progress.get("batch") == batch_id:
            return
        clock = batch.agg(
            greatest(
                F.max("tick"), lit(pending_table.progress.get("clock", -MAX_DURATION))
            )
        ).first()[0]
        watermark = MAX_DURATION if clock == END_OF_INPUT else clock - feed.disorder
        events = numbered(batch.unionByName(pending_table.read()), keys, EVENT_ORDER)
        is_pending = col("epoch_s").between(watermark + 1, clock)
        handler(events.where(~is_pending), watermark, batch_id)
        if feed.disorder:
            pending_table.replace(events.where(is_pending), batch=batch_id, clock=clock)

    job.each_batch(name, rows, process_batch, mode="update")
