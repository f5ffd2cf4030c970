"""Streaming top-N rankings of the most requested pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sequence

from clickloom.analyses.pages import (
    PAGE_OUT_OF_ORDERNESS,
    PAGE_WINDOW,
    TOP_PAGES,
    first_open_window_end,
    is_page_view,
    page_reports,
)
from clickloom.functions.times import SlidingWindow, day_of, to_seconds
from clickloom.jobs.rankings import publish_rankings
from clickloom.operators.lateness import with_max_seen_time
from clickloom.operators.ranking import sliding_top_n
from clickloom.operators.windows import clip_spans, merge_spans
from clickloom.sinks.versioned import VersionedTable
from clickloom.sources.records import parse_access_log
from clickloom.sources.schemas import LINE_SCHEMA, TABLE_SCHEMAS, parse_column_types
from clickloom.sources.streams import Source
from clickloom.streaming.intake import (
    LATE,
    REJECTED,
    ingest_feed,
    trusted_event_time,
    foreach_source_batch,
)
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.windows import emit_closed_spans
from clickloom.workspace import cached

PAGE_RANKING_SCHEMA = "window_end bigint, row_num bigint, url string, cnt bigint"
PAGE_SPANS_SCHEMA = "url string, first_end bigint, last_end bigint, cnt bigint"


def hot_pages_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = PAGE_WINDOW,
    top: int = TOP_PAGES,
    disorder: int = PAGE_OUT_OF_ORDERNESS,
) -> StreamingJob:
    """Rank the most requested URLs in raw access logs, emitting each window once when it closes.

    Outputs: ``ranking``, the text ``reports``, ``late`` requests and ``rejected`` lines.
    """
    job = StreamingJob(spark, output, window=window, top=top, disorder=disorder)
    epoch_s = to_seconds("epoch_ms")
    feed = ingest_feed(
        job,
        source,
        LINE_SCHEMA,
        disorder,
        parse_access_log,
        epoch_s,
        is_page_view(),
        window.last_end(epoch_s),
    )
    closed_spans = emit_closed_spans(feed, ["url"], epoch_s, window, job.shards)
    publish_rankings(
        job,
        closed_spans,
        lambda spans: sliding_top_n(spans, "url", window, top),
        page_reports,
        PAGE_RANKING_SCHEMA,
    )
    return job


def revised_pages_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = PAGE_WINDOW,
    top: int = TOP_PAGES,
    disorder: int = PAGE_OUT_OF_ORDERNESS,
    grace: int = 60,
) -> StreamingJob:
    """Maintain a page ranking that late requests can update for ``grace`` seconds after a window closes.

    Outputs: ``ranking``, a :class:`~clickloom.sinks.versioned.VersionedTable` partitioned by day, ``late`` requests
    that missed a window despite the grace period, and ``rejected`` requests whose windows are outside the supported
    date range.

    Spark's watermark advances only between batches. This job instead checks each request against the maximum event
    time seen before it, so the ranking does not depend on batch boundaries.
    """
    job = StreamingJob(
        spark, output, window=window, top=top, disorder=disorder, grace=grace
    )
    max_lateness = disorder + grace
    ranking_table = VersionedTable(
        spark,
        job.path("ranking"),
        f"{PAGE_RANKING_SCHEMA}, day date",
        "day",
        keep_history=False,
    )
    counts_table = VersionedTable(
        spark, job.progress_path("open_counts"), PAGE_SPANS_SCHEMA, keep_history=False
    )

    def first_open_end_at(max_time_ms: Column) -> Column:
        return window.first_end(to_seconds(max_time_ms) - max_lateness)

    # Write the ranking before the counts, which commit the batch ID, so that retrying a batch is idempotent.
    def update_ranking(requests: DataFrame, batch_id: int, _: dict) -> None:
        if counts_table.progress.get("batch") == batch_id:
            return
        epoch_s = to_seconds("epoch_ms")
        previous_max_time_ms = lit(counts_table.progress.get("newest_ms")).cast("long")
        requests = requests.withColumn("tick_ms", trusted_event_time(epoch_s) * 1000)
        max_time_ms = requests.agg(
            greatest(F.max("tick_ms"), previous_max_time_ms)
        ).first()[0]
        views = with_max_seen_time(requests, "tick_ms").where(is_page_view())
        views = views.withColumn(
            "newest_seen", greatest("newest_seen", previous_max_time_ms)
        )
        has_valid_dates = (
            day_of(window.first_end(epoch_s)).isNotNull()
            & day_of(window.last_end(epoch_s)).isNotNull()
        )
        first_open_end = first_open_window_end(window, max_lateness)
        with cached(views):
            for output_name, condition in {
                REJECTED: ~has_valid_dates,
                LATE: has_valid_dates & (first_open_end > window.first_end(epoch_s)),
            }.items():
                job.append_batch(
                    output_name,
                    views.where(condition).select(
                        *parse_column_types(TABLE_SCHEMAS["page_requests"])
                    ),
                    batch_id,
                )
            new_spans = views.where(has_valid_dates).select(
                "url", first_open_end, window.last_end(epoch_s), lit(1)
            )
            spans = clip_spans(new_spans.toDF(*counts_table.schema.names)).unionByName(
                counts_table.read()
            )
            affected_days = _get_affected_days(spans)
            finalized_ranking = ranking_table.read(affected_days).where(
                col("window_end") < first_open_end_at(previous_max_time_ms)
            )
            updated_ranking = sliding_top_n(spans, "url", window, top).withColumn(
                "day", day_of("window_end")
            )
            ranking_table.replace(
                updated_ranking.unionByName(finalized_ranking), affected_days
            )
            open_spans = clip_spans(
                spans, first=first_open_end_at(lit(max_time_ms).cast("long"))
            )
            counts_table.replace(
                merge_spans(open_spans, ["url"]), batch=batch_id, newest_ms=max_time_ms
            )

    foreach_source_batch(
        job, "ranking", source, TABLE_SCHEMAS["page_requests"], update_ranking
    )
    job.offer("ranking", lambda: ranking_table.read().drop("day"))
    for output_name in (LATE, REJECTED):
        job.declare(output_name, TABLE_SCHEMAS["page_requests"])
    return job


def _get_affected_days(spans: DataFrame) -> list[str]:
    date_ranges = spans.select(
        day_of("first_end").alias("first"), day_of("last_end").alias("last")
    ).distinct()
    days = sequence("first", "last").cast("array<string>")
    return sorted({day for row in date_ranges.select(days).collect() for day in row[0]})
