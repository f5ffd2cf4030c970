"""Streaming metrics per marketing channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_sketch_estimate, hll_union_agg

from clickloom.analyses.marketing import (
    ACTIVITY_KEYS,
    MARKETING_WINDOW,
    aggregate_activity_counts,
    is_channel_activity,
)
from clickloom.functions.predicates import all_not_null
from clickloom.functions.sketches import distinct_sketch
from clickloom.functions.times import DAY, HOUR, SlidingWindow, to_seconds
from clickloom.sources.schemas import TABLE_SCHEMAS
from clickloom.sources.streams import Source
from clickloom.streaming.intake import ingest_feed
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.windows import emit_closed_spans, spark_window, window_end

REACH_WINDOW = SlidingWindow(size=DAY, slide=HOUR)


def channel_counts_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = MARKETING_WINDOW,
    disorder: int = 0,
) -> StreamingJob:
    """Count marketing events per channel and behaviour, excluding uninstalls. Each window is emitted once when it closes.

    Outputs: ``counts``, and the ``late`` and ``rejected`` events.
    """
    job = StreamingJob(spark, output, window=window, disorder=disorder)
    epoch_s = to_seconds("epoch_ms")
    ingest_options = {
        "seconds": epoch_s,
        "wanted": is_channel_activity(),
        "counts_until": window.last_end(epoch_s),
    }
    feed = ingest_feed(
        job, source, TABLE_SCHEMAS["marketing_events"], disorder, **ingest_options
    )

    def write_counts(spans: DataFrame, batch_id: int) -> None:
        job.append_batch("counts", aggregate_activity_counts(spans, window), batch_id)

    job.each_batch(
        "counts",
        emit_closed_spans(feed, ACTIVITY_KEYS, epoch_s, window, job.shards),
        write_counts,
    )
    job.declare(
        "counts",
        "window_start bigint, window_end bigint, channel string, behavior string, cnt bigint",
    )
    return job


def channel_reach_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = REACH_WINDOW,
    disorder: int = 0,
) -> StreamingJob:
    """Estimate the distinct users that each channel reached, keeping one small sketch per channel and window.

    Outputs: ``reach``, and the ``late`` and ``rejected`` events.
    """
    job = StreamingJob(spark, output, window=window, disorder=disorder)
    epoch_s = to_seconds("epoch_ms")
    event_filter = is_channel_activity() & all_not_null("user_id")
    feed = ingest_feed(
        job,
        source,
        TABLE_SCHEMAS["marketing_events"],
        disorder,
        seconds=epoch_s,
        wanted=event_filter,
    )
    # Pre-aggregate per slide so each event updates only one sketch, then merge the sketches into sliding windows.
    reach = (
        feed.on_window_clock(feed.events, epoch_s, window.slide)
        .groupBy(
            spark_window("event_time", SlidingWindow(window.slide, window.slide)),
            "shift",
            "channel",
        )
        .agg(count("*").alias("cnt"), distinct_sketch("user_id").alias("audience"))
        .groupBy(spark_window("window", window), "shift", "channel")
        .agg(
            F.sum("cnt").alias("cnt"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("reach"),
        )
    )
    job.append("reach", reach.select("channel", window_end(), "cnt", "reach"))
    return job
