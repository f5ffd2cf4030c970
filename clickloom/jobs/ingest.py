"""Ingest raw messages and lines into typed tables.

The jobs checkpoint the files and offsets they have read, so a rerun loads only new data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from clickloom.functions.times import HOUR, day_of, to_seconds
from clickloom.sinks.outputs import write_metrics, write_table
from clickloom.sources.records import (
    filter_valid_records,
    validate_feed_lines,
    parse_access_log,
    parse_feed,
    parse_messages,
    filter_invalid_records,
)
from clickloom.sources.schemas import FEED_SCHEMAS, LINE_SCHEMA, TABLE_SCHEMAS
from clickloom.sources.streams import Source
from clickloom.streaming.dedup import deduplicate_stream
from clickloom.streaming.intake import REJECTED, Transform, foreach_source_batch
from clickloom.streaming.job import StreamingJob
from clickloom.workspace import cached

MESSAGE_ID_COLUMNS = ["msg_partition", "msg_offset"]
REDELIVERY_HORIZON = HOUR


def behavior_topic_job(
    spark: SparkSession, source: Source, output: str, horizon: int = REDELIVERY_HORIZON
) -> StreamingJob:
    """Ingest each message of a behaviour topic exactly once, deduplicating redeliveries however late they arrive.

    Streaming state holds message IDs for the last ``horizon`` seconds of broker time; older IDs are looked up in storage.
    Outputs: ``behavior`` and ``message_ids``, partitioned by day, and ``rejected`` messages with their raw bytes.
    """
    job = StreamingJob(spark, output, horizon=horizon)

    def write_batch(records: DataFrame, _: bool, batch_id: int) -> None:
        events = (
            filter_valid_records(records)
            .drop("broker_time")
            .withColumn("day", day_of("epoch_s"))
        )
        job.append_parts("behavior", events, "day", batch_id)
        job.append_batch(REJECTED, filter_invalid_records(records), batch_id)

    foreach_deduplicated_batch(job, source, write_batch, horizon)
    job.declare(
        "behavior",
        f"msg_partition bigint, msg_offset bigint, {FEED_SCHEMAS['behavior']}, day date",
    )
    return job


def foreach_deduplicated_batch(
    job: StreamingJob,
    source: Source,
    handler: Callable[[DataFrame, bool, int], None],
    horizon: int = REDELIVERY_HORIZON,
) -> None:
    """Call ``handler(records, input_ended, batch_id)`` for each micro-batch of deduplicated, parsed messages."""

    def process_batch(messages: DataFrame, input_ended: bool, batch_id: int) -> None:
        with cached(parse_messages(messages, "behavior")) as records:
            handler(records, input_ended, batch_id)

    broker_epoch_s = unix_seconds("broker_time")
    deduplicate_stream(
        job,
        "message_ids",
        source,
        TABLE_SCHEMAS["behavior_topic"],
        MESSAGE_ID_COLUMNS,
        broker_epoch_s,
        horizon,
        process_batch,
    )
    job.declare(
        REJECTED,
        "msg_partition bigint, msg_offset bigint, reason string, msg_value binary",
    )


def access_log_job(
    spark: SparkSession, source: Source, output: str, strict: bool = False
) -> StreamingJob:
    """Parse access-log lines into typed requests. With ``strict``, a malformed line fails the whole batch.

    Outputs: ``requests``, partitioned by day, and ``rejected`` lines.
    """
    job = StreamingJob(spark, output)
    _ingest_lines(
        job,
        source,
        parse_access_log,
        "requests",
        REJECTED,
        strict,
        day_of(to_seconds("epoch_ms")),
    )
    job.declare("requests", f"{TABLE_SCHEMAS['page_requests']}, day date")
    return job


def csv_feeds_job(
    spark: SparkSession,
    behavior: Source,
    ad_click: Source,
    login: Source,
    order: Source,
    output: str,
    strict: bool = False,
) -> StreamingJob:
    """Ingest the four headerless CSV feeds. With ``strict``, a malformed line fails that feed's whole batch.

    Outputs: one table named after each feed, and its malformed lines in ``<feed>_rejected``.
    """
    job = StreamingJob(spark, output)
    for feed, source in {
        "behavior": behavior,
        "ad_click": ad_click,
        "login": login,
        "order": order,
    }.items():
        _ingest_lines(
            job,
            source,
            partial(parse_feed, feed=feed),
            feed,
            f"{feed}_rejected",
            strict,
        )
        job.declare(feed, f"seq bigint, {FEED_SCHEMAS[feed]}")
    return job


def _ingest_lines(
    job: StreamingJob,
    source: Source,
    parse: Transform,
    table: str,
    rejected_table: str,
    strict: bool,
    partition_day: Column | None = None,
) -> None:
    def write_batch(lines: DataFrame, batch_id: int, _: dict) -> None:
        with cached(parse(lines)) as records:
            if partition_day is None:
                job.append_batch(table, filter_valid_records(records, strict), batch_id)
            else:
                job.append_parts(
                    table,
                    filter_valid_records(records, strict).withColumn(
                        "day", partition_day
                    ),
                    "day",
                    batch_id,
                )
            job.append_batch(rejected_table, filter_invalid_records(records), batch_id)

    foreach_source_batch(job, table, source, LINE_SCHEMA, write_batch)
    job.declare(
        rejected_table, "seq bigint, file_name string, reason string, line string"
    )


def quarantine_bad_lines(
    csv_lines: DataFrame, access_lines: DataFrame, output: str
) -> DataFrame:
    """Store every malformed line, whole, with its origin and the reason, and return them.

    Writes ``<output>/lines``, and the numbers of lines read, accepted and rejected to ``<output>/report.json``.
    """
    csv_lines = csv_lines.withColumn("source_table", lit("csv_lines"))
    access_lines = access_lines.withColumn("source_table", lit("access_lines"))
    columns = ["source_table", "seq", "file_name", "reason", "line"]
    validated_lines = (
        validate_feed_lines(csv_lines)
        .select(columns)
        .union(parse_access_log(access_lines).select(columns))
    )
    rejected_lines = write_table(
        validated_lines.where(col("reason").isNotNull()), f"{output}/lines"
    )

    def count_lines(source_table: str, lines: DataFrame) -> dict[str, int]:
        read_count = lines.count()
        rejected_count = rejected_lines.where(
            col("source_table") == source_table
        ).count()
        return {
            "read": read_count,
            "accepted": read_count - rejected_count,
            "rejected": rejected_count,
        }

    report = {
        "csv_lines": count_lines("csv_lines", csv_lines),
        "access_lines": count_lines("access_lines", access_lines),
    }
    write_metrics(rejected_lines.sparkSession, f"{output}/report.json", report)
    return rejected_lines
