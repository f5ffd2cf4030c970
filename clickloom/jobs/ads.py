"""Streaming jobs for the ad-click feed: the daily click cap and per-province click counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from clickloom.analyses.ads import (
    CAP_KEYS,
    CLICK_CAP,
    CLICK_WINDOW,
    click_route_columns,
    is_valid_click,
    with_window_label,
)
from clickloom.functions.messages import WARNING_LABEL, cap_warning
from clickloom.functions.times import (
    SHOP_UTC_OFFSET,
    SlidingWindow,
    day_end,
    day_of,
    is_plausible_epoch,
)
from clickloom.operators.lateness import with_max_seen_time
from clickloom.operators.sequences import ARRIVAL_ORDER
from clickloom.operators.windows import sum_spans, to_spans
from clickloom.sources.schemas import TABLE_SCHEMAS
from clickloom.sources.streams import Source
from clickloom.streaming.caps import (
    foreach_numbered_batch,
    numbered,
    with_daily_counters,
)
from clickloom.streaming.feeds import Feed
from clickloom.streaming.intake import LATE, PASSED, ingest_csv_feed, route_source
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.windows import OpenWindowStore, emit_closed_spans
from clickloom.workspace import cached

ROUTED_CLICKS_SCHEMA = "seq bigint, user_id bigint, ad_id bigint, cap_day date, lag_s bigint, click_no bigint, route string"


def ad_blacklist_job(
    spark: SparkSession,
    source: Source,
    output: str,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
    disorder: int = 0,
) -> StreamingJob:
    """Emit the first ``cap`` clicks per user, ad and day, and a single warning when the cap is exceeded.

    A late click still counts while its day is open, and is numbered after the clicks already processed.
    Outputs: ``clicks``, with the labels ``passed`` and ``warning``, ``late`` clicks and ``rejected`` lines.
    """
    job = StreamingJob(spark, output, cap=cap, utc_offset=utc_offset, disorder=disorder)
    feed = ingest_csv_feed(
        job, source, "ad_click", disorder, counts_until=day_end("epoch_s", utc_offset)
    )

    def write_batch(clicks: DataFrame, _: int, batch_id: int) -> None:
        route, message = click_route_columns(col("number"), cap)
        columns = (
            *feed.events.columns,
            day_of("epoch_s", utc_offset).alias("day"),
            message,
            route.alias("label"),
        )
        job.append_parts(
            "clicks",
            clicks.where(col("number") <= cap + 1).select(*columns),
            "label",
            batch_id,
        )

    foreach_numbered_batch(job, "clicks", feed, CAP_KEYS, utc_offset, write_batch)
    job.declare(
        "clicks", f"{TABLE_SCHEMAS['ad_click_log']}, day date, msg string, label string"
    )
    return job


def arrival_cap_job(
    spark: SparkSession,
    source: Source,
    output: str,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
) -> StreamingJob:
    """Apply the daily cap in arrival order, using the day of the latest event time seen and dropping no clicks.

    Reads typed clicks. A click without a user, an ad or a timestamp from 1970 to 2099 is routed to ``invalid``.
    Outputs: all ``clicks``, partitioned by ``route``, and a copy of the ``late`` ones, where ``lag_s`` is above 0.
    """
    job = StreamingJob(spark, output, cap=cap, utc_offset=utc_offset)
    columns = ["seq", *CAP_KEYS, "cap_day", "lag_s"]

    def track_max_event_time(clicks: DataFrame) -> DataFrame:
        event_time = when(
            is_valid_click() & is_plausible_epoch("epoch_s"), col("epoch_s")
        )
        return with_max_seen_time(
            clicks.select("seq", *CAP_KEYS, event_time.alias("tick")), "tick"
        )

    def assign_cap_day(clicks: DataFrame, previous_max_time: Column) -> DataFrame:
        max_event_time = when(
            col("tick").isNotNull(), greatest("tick", "newest_seen", previous_max_time)
        )
        day_columns = {
            "cap_day": day_of(max_event_time, utc_offset),
            "day_end": day_end(max_event_time, utc_offset),
        }
        routing_columns = {
            "lag_s": max_event_time - col("tick"),
            "is_event": max_event_time.isNotNull(),
            "route": lit(PASSED),
        }
        return clicks.withColumns(day_columns | routing_columns).drop("newest_seen")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_clicks = batch_df.where(~col("is_event") & col("tick").isNull())
        clicks = numbered(batch_df, CAP_KEYS, ARRIVAL_ORDER).unionByName(
            invalid_clicks, allowMissingColumns=True
        )
        click_number = col("number")
        with cached(
            clicks.select(
                *columns,
                click_number.alias("click_no"),
                *click_route_columns(click_number, cap),
            )
        ) as routed_clicks:
            job.append_parts("clicks", routed_clicks, "route", batch_id)
            job.append_batch(LATE, routed_clicks.where(col("lag_s") > 0), batch_id)

    feed = Feed.of(
        job,
        route_source(
            job,
            source,
            TABLE_SCHEMAS["ad_click_log"],
            track_max_event_time,
            assign_cap_day,
            (),
            reads_once=True,
        ),
        0,
    )
    job.each_batch(
        "clicks", with_daily_counters(feed, CAP_KEYS), write_batch, mode="update"
    )
    for name in ("clicks", LATE):
        job.declare(name, f"{ROUTED_CLICKS_SCHEMA}, msg string")
    return job


def province_clicks_job(
    spark: SparkSession,
    source: Source,
    output: str,
    cap: int = CLICK_CAP,
    utc_offset: int = SHOP_UTC_OFFSET,
    window: SlidingWindow = CLICK_WINDOW,
    disorder: int = 0,
) -> StreamingJob:
    """Apply the daily click cap and count the remaining clicks per province, emitting each window once when it closes.

    A late click whose day is still open counts toward the cap and toward any of its windows that are still open.
    Outputs: ``counts``, ``warning``, ``late`` clicks and ``rejected`` lines.
    """
    job = StreamingJob(
        spark, output, cap=cap, utc_offset=utc_offset, window=window, disorder=disorder
    )
    feed = ingest_csv_feed(
        job, source, "ad_click", disorder, counts_until=day_end("epoch_s", utc_offset)
    )
    window_store = OpenWindowStore(job, "province string", window)

    def write_batch(clicks: DataFrame, watermark: int, batch_id: int) -> None:
        if window_store.has_seen(batch_id):
            return
        day = day_of("epoch_s", utc_offset).alias("day")
        message = cap_warning(cap).alias("msg")
        with cached(
            clicks.select(*CAP_KEYS, "province", "epoch_s", "number")
        ) as clicks:
            warnings = clicks.where(col("number") == cap + 1).select(
                *CAP_KEYS, day, "epoch_s", message
            )
            job.append_batch(WARNING_LABEL, warnings, batch_id)
            spans = to_spans(
                clicks.where(col("number") <= cap), ["province"], "epoch_s", window
            )
            with window_store.advance(spans, watermark, batch_id) as closed_spans:
                job.append_batch(
                    "counts", sum_spans(closed_spans, ["province"], window), batch_id
                )

    foreach_numbered_batch(job, "counts", feed, CAP_KEYS, utc_offset, write_batch)
    job.declare("counts", "window_end bigint, province string, cnt bigint")
    job.declare(
        WARNING_LABEL,
        "user_id bigint, ad_id bigint, day date, epoch_s bigint, msg string",
    )
    return job


def uncapped_province_clicks_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = CLICK_WINDOW,
    disorder: int = 0,
) -> StreamingJob:
    """Count all ad clicks per province without applying the cap, emitting each window once when it closes.

    Outputs: ``counts``, with a display label per window, ``late`` clicks and ``rejected`` lines.
    """
    job = StreamingJob(spark, output, window=window, disorder=disorder)
    feed = ingest_csv_feed(
        job, source, "ad_click", disorder, counts_until=window.last_end("epoch_s")
    )

    def write_batch(spans: DataFrame, batch_id: int) -> None:
        job.append_batch(
            "counts",
            with_window_label(sum_spans(spans, ["province"], window)),
            batch_id,
        )

    job.each_batch(
        "counts",
        emit_closed_spans(feed, ["province"], "epoch_s", window, job.shards),
        write_batch,
    )
    job.declare(
        "counts", "window_end bigint, window_label string, province string, cnt bigint"
    )
    return job
