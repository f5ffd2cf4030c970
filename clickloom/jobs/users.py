"""Streaming jobs on the typed behaviour log."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window

from clickloom.analyses.users import CART_TIMEOUT, select_cart_events, is_cart_event
from clickloom.functions.predicates import null_safe_equals, all_not_null
from clickloom.functions.times import DAY, MINUTE
from clickloom.sources.schemas import FEED_SCHEMAS, TABLE_SCHEMAS, parse_column_types
from clickloom.sources.streams import Source
from clickloom.streaming.dedup import deduplicate_stream
from clickloom.streaming.intake import ingest_feed
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.sequences import match_followed_within


def behavior_dedup_job(
    spark: SparkSession, source: Source, output: str, horizon: int = DAY
) -> StreamingJob:
    """Deduplicate behaviour events, regardless of how often or how late they are redelivered.

    Streaming state covers the last ``horizon`` seconds of event time; older events are checked against their stored
    day partition.
    Output: ``events``, partitioned by day.
    """
    job = StreamingJob(spark, output, horizon=horizon)
    schema = FEED_SCHEMAS["behavior"]
    deduplicate_stream(
        job,
        "events",
        source,
        schema,
        list(parse_column_types(schema)),
        col("epoch_s"),
        horizon,
    )
    return job


def sessions_job(
    spark: SparkSession,
    source: Source,
    output: str,
    gap: int = 30 * MINUTE,
    disorder: int = 0,
) -> StreamingJob:
    """Sessionize each user's events on inactivity of more than ``gap`` seconds, emitting each session when it closes.

    Outputs: ``sessions``, and the ``late`` and ``rejected`` events.
    """
    job = StreamingJob(spark, output, gap=gap, disorder=disorder)
    feed = ingest_feed(
        job,
        source,
        TABLE_SCHEMAS["behavior_log"],
        disorder,
        wanted=all_not_null("user_id"),
    )
    sessions = (
        feed.on_window_clock(feed.events, "epoch_s")
        .groupBy("user_id", "shift", session_window("event_time", f"{gap} seconds"))
        .agg(
            F.min("epoch_s").alias("first_time"),
            F.max("epoch_s").alias("last_time"),
            count("*").alias("event_cnt"),
            count_if(null_safe_equals("behavior", "pv")).alias("pv_cnt"),
            count_if(null_safe_equals("behavior", "buy")).alias("buy_cnt"),
        )
    )
    job.append("sessions", sessions.drop("session_window", "shift"))
    return job


def abandoned_carts_job(
    spark: SparkSession,
    source: Source,
    output: str,
    limit: int = CART_TIMEOUT,
    disorder: int = 0,
) -> StreamingJob:
    """Emit each add-to-cart event once ``limit`` seconds have passed without the user buying the item.

    Outputs: ``carts``, and the ``late`` and ``rejected`` events.
    """
    job = StreamingJob(spark, output, limit=limit, disorder=disorder)
    feed = ingest_feed(
        job, source, TABLE_SCHEMAS["behavior_log"], disorder, wanted=is_cart_event()
    )
    events = feed.watermarked(select_cart_events(feed.events))
    keys = ["user_id", "item_id"]
    carts = match_followed_within(
        events,
        keys,
        null_safe_equals("behavior", "cart"),
        null_safe_equals("behavior", "buy"),
        limit,
        job.shards,
    )
    time_columns = col("epoch_s").alias("cart_time"), col("decided_time").alias(
        "deadline"
    )
    job.append(
        "carts", carts.where(~col("followed")).select("seq", *keys, *time_columns)
    )
    return job
