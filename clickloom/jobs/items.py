"""Streaming top-N rankings of the most viewed items."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from clickloom.analyses.items import ITEM_WINDOW, TOP_ITEMS, item_reports, rank_in_sql
from clickloom.functions.predicates import null_safe_equals
from clickloom.functions.times import MAX_DURATION, HOUR, SlidingWindow, floor_to
from clickloom.jobs.ingest import MESSAGE_ID_COLUMNS, foreach_deduplicated_batch
from clickloom.jobs.rankings import publish_rankings
from clickloom.operators.changelog import apply_changes, compute_changelog
from clickloom.operators.ordered import max_aggregate, with_preceding
from clickloom.operators.ranking import sliding_top_n, top_n
from clickloom.operators.windows import clip_spans, sum_spans, to_spans
from clickloom.sinks.versioned import VersionedTable
from clickloom.sources.records import (
    filter_valid_records,
    parse_messages,
    filter_invalid_records,
)
from clickloom.sources.schemas import TABLE_SCHEMAS
from clickloom.sources.streams import Source
from clickloom.streaming.dedup import drop_local_duplicates
from clickloom.streaming.intake import LATE, REJECTED, ingest_feed, ingest_csv_feed
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.windows import OpenWindowStore, spark_window, window_end
from clickloom.workspace import cached

ITEM_RANKING_SCHEMA = "window_end bigint, row_num bigint, item_id bigint, cnt bigint"
CLOSING_MESSAGE_SCHEMA = "closing_partition bigint, closing_offset bigint"


def hot_items_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    disorder: int = 0,
) -> StreamingJob:
    """Rank the most viewed items in a behaviour topic, emitting each window once when it closes.

    Messages of any behaviour type advance the watermark.
    Outputs: ``ranking``, the text ``reports``, ``late`` views and ``rejected`` messages.
    """
    job = StreamingJob(spark, output, window=window, top=top, disorder=disorder)
    parse = partial(parse_messages, feed="behavior")
    feed = ingest_feed(
        job, source, TABLE_SCHEMAS["behavior_topic"], disorder, parse, wanted=_is_view()
    )

    # A redelivered message keeps its original event time, so it is either still in the deduplication state or late.
    views = drop_local_duplicates(
        feed.events.select(*MESSAGE_ID_COLUMNS, "item_id", "epoch_s")
    )
    deduplicated_views = feed.on_window_clock(
        views, "epoch_s", window.slide
    ).dropDuplicates([*MESSAGE_ID_COLUMNS, "event_time"])

    def rank_items(counts: DataFrame) -> DataFrame:
        return top_n(counts, ["window_end"], "cnt", "item_id", top)

    publish_rankings(
        job,
        _count_views_by_window(deduplicated_views, window),
        rank_items,
        item_reports,
        ITEM_RANKING_SCHEMA,
    )
    return job


def hot_items_changelog_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    disorder: int = 0,
) -> StreamingJob:
    """Rank the most viewed items in a behaviour feed using SQL, and publish ranking updates as a changelog.

    Outputs: the ``changelog`` of rows to retract and add, ``late`` views and ``rejected`` lines. Reading ``ranking``
    applies the changelog. The streaming counts are registered as the temporary view ``live_item_view_counts``.
    """
    job = StreamingJob(spark, output, window=window, top=top, disorder=disorder)
    feed = ingest_csv_feed(job, source, "behavior", disorder, wanted=_is_view())
    views = feed.rows.where("is_event").select("item_id", "epoch_s", "tick")
    counts = _count_views_by_window(
        feed.on_window_clock(views, "epoch_s", window.slide),
        window,
        F.max("tick").alias("newest"),
    )
    counts.createOrReplaceTempView("live_item_view_counts")
    state_table = VersionedTable(
        spark,
        job.progress_path("open_rankings"),
        ITEM_RANKING_SCHEMA,
        keep_history=False,
    )

    def publish_changes(updated_counts: DataFrame, batch_id: int) -> None:
        if state_table.progress.get("batch") == batch_id:
            return
        old_ranking = state_table.read()
        # Counts only increase, so a window's new top N is a subset of its previous top N plus the updated items.
        candidates = updated_counts.drop("newest").unionByName(
            old_ranking.drop("row_num")
        )
        latest_counts = candidates.groupBy("window_end", "item_id").agg(
            F.max("cnt").alias("cnt")
        )
        with cached(
            rank_in_sql(latest_counts, "ranking_candidates", top)
        ) as new_ranking:
            job.append_batch(
                "changelog",
                compute_changelog(old_ranking, new_ranking, batch_id),
                batch_id,
            )
            previous_max_time = lit(state_table.progress.get("clock", -MAX_DURATION))
            max_time = updated_counts.agg(
                greatest(F.max("newest"), previous_max_time)
            ).first()[0]
            state_table.replace(
                new_ranking.where(col("window_end") > max_time - disorder),
                batch=batch_id,
                clock=max_time,
            )

    job.each_batch(
        "changelog",
        spark.table("live_item_view_counts"),
        publish_changes,
        mode="update",
    )
    job.declare("changelog", f"change_no bigint, is_add boolean, {ITEM_RANKING_SCHEMA}")
    job.offer("ranking", lambda: apply_changes(job.read("changelog")))
    return job


def window_closing_job(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = ITEM_WINDOW,
    top: int = TOP_ITEMS,
    max_lead: int = HOUR,
) -> StreamingJob:
    """Rank items using a per-message watermark, and report each window's closing message and late view count.

    Messages are processed in broker order, regardless of batch boundaries. Those with an event time before 1970, or
    more than ``max_lead`` seconds after their broker timestamp, are ``rejected``. The other outputs are ``ranking``
    and ``late``: the views that missed the windows from ``first_end`` to ``last_end``. Reading ``windows`` joins the two.
    """
    job = StreamingJob(spark, output, window=window, top=top, max_lead=max_lead)
    window_store = OpenWindowStore(job, "item_id bigint", window)
    event_time = col("epoch_s")
    message_watermark = col("clock")

    def process_batch(records: DataFrame, input_ended: bool, batch_id: int) -> None:
        if window_store.has_seen(batch_id):
            return
        invalid_time_reason = when(
            ~event_time.between(0, unix_seconds("broker_time") + max_lead), "bad_clock"
        )
        records = records.withColumn("reason", coalesce("reason", invalid_time_reason))
        job.append_batch(REJECTED, filter_invalid_records(records), batch_id)

        valid_records = filter_valid_records(records).withColumn(
            "stored_at", unix_micros("broker_time")
        )
        with_running_max = with_preceding(
            valid_records,
            [],
            ["stored_at", *MESSAGE_ID_COLUMNS],
            clock=max_aggregate(event_time),
        )
        previous_watermark = lit(max(window_store.watermark, -1))
        with cached(
            with_running_max.withColumn(
                "clock", greatest(message_watermark, previous_watermark)
            )
        ) as messages:
            view_spans = to_spans(
                messages.where(_is_view()),
                [*MESSAGE_ID_COLUMNS, "item_id", "clock"],
                event_time,
                window,
            )
            job.append_batch(
                LATE,
                clip_spans(
                    view_spans, last=floor_to(message_watermark, window.slide)
                ).drop("clock"),
                batch_id,
            )
            watermark = (
                MAX_DURATION
                if input_ended
                else messages.agg(
                    greatest(F.max(event_time), previous_watermark)
                ).first()[0]
            )
            with window_store.advance(
                clip_spans(view_spans, first=window.first_end(message_watermark)),
                watermark,
                batch_id,
            ) as closed_spans:
                ranking = _build_top_n_lists(closed_spans, window, top).join(
                    _find_window_closing_messages(messages, window),
                    "window_end",
                    "left",
                )
                job.append_batch("ranking", ranking, batch_id)

    def read_windows() -> DataFrame:
        late_counts = sum_spans(
            job.read(LATE).select("first_end", "last_end", lit(1).alias("missed")),
            [],
            window,
        )
        joined = (
            job.read("ranking")
            .join(late_counts, "window_end", "left")
            .fillna(0, ["missed"])
        )
        return joined.select(
            "window_end",
            "top_items",
            "counted",
            "missed",
            "closing_partition",
            "closing_offset",
        )

    foreach_deduplicated_batch(job, source, process_batch)
    job.declare(
        "ranking",
        f"window_end bigint, top_items array<bigint>, counted bigint, {CLOSING_MESSAGE_SCHEMA}",
    )
    job.declare(
        LATE,
        "msg_partition bigint, msg_offset bigint, item_id bigint, first_end bigint, last_end bigint",
    )
    job.offer("windows", read_windows)
    return job


def _is_view() -> Column:
    return null_safe_equals("behavior", "pv")


def _count_views_by_window(
    views: DataFrame, window: SlidingWindow, *extra_aggregates: Column
) -> DataFrame:
    grouped = views.groupBy(spark_window("event_time", window), "shift", "item_id")
    return (
        grouped.agg(count("*").alias("cnt"), *extra_aggregates)
        .select(window_end(), "*")
        .drop("window", "shift")
    )


def _build_top_n_lists(spans: DataFrame, window: SlidingWindow, top: int) -> DataFrame:
    items_by_rank = sort_array(collect_list(struct("row_num", "item_id")))[
        "item_id"
    ].alias("top_items")
    top_n_lists = (
        sliding_top_n(spans, "item_id", window, top)
        .groupBy("window_end")
        .agg(items_by_rank)
    )
    return top_n_lists.join(
        sum_spans(spans.drop("item_id"), [], window).withColumnRenamed(
            "cnt", "counted"
        ),
        "window_end",
    )


def _find_window_closing_messages(
    messages: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Return the partition and offset of the message that closes each window.

    Windows that start after the watermark preceding the message are skipped, as they contain no views yet.
    """
    first_end = window.first_end("clock")
    last_end = least(window.last_end("clock"), "epoch_s")
    window_ends = explode(
        when(first_end <= last_end, sequence(first_end, last_end, lit(window.slide)))
    )
    return messages.select(window_ends, *MESSAGE_ID_COLUMNS).toDF(
        "window_end", "closing_partition", "closing_offset"
    )
