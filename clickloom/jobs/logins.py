"""Streaming alerts for brute-force login attempts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from clickloom.analyses.logins import (
    BURST_THRESHOLD,
    FAILURE_DURATION,
    LOGIN_OUT_OF_ORDERNESS,
    select_login_attempts,
    find_failure_pairs,
    is_failure,
)
from clickloom.functions.messages import (
    arrival_pair_alert,
    burst_alert,
    event_pair_alert,
)
from clickloom.functions.predicates import null_safe_equals, all_not_null
from clickloom.functions.times import is_plausible_epoch
from clickloom.operators.lateness import with_max_seen_time
from clickloom.operators.sequences import ARRIVAL_ORDER
from clickloom.sources.records import (
    filter_valid_records,
    parse_feed,
    filter_invalid_records,
)
from clickloom.sources.schemas import LINE_SCHEMA, TABLE_SCHEMAS
from clickloom.sources.streams import Source
from clickloom.streaming.arrivals import (
    detect_bursts_by_arrival,
    summarize_batch_boundaries,
    match_pairs_across_batches,
    aggregate_runs_per_clock,
)
from clickloom.streaming.bursts import detect_closed_bursts
from clickloom.streaming.feeds import Feed
from clickloom.streaming.intake import (
    LATE,
    PASSED,
    REJECTED,
    ingest_feed,
    ingest_csv_feed,
    union_routes,
    route_source,
)
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.sequences import match_adjacent_within, match_after_run


def failure_burst_job(
    spark: SparkSession,
    source: Source,
    output: str,
    threshold: int = BURST_THRESHOLD,
    duration: int = FAILURE_DURATION,
    disorder: int = LOGIN_OUT_OF_ORDERNESS,
) -> StreamingJob:
    """Alert on more than ``threshold`` login failures within ``duration`` seconds of the first failure.

    An alert is emitted when its deadline passes, even if the user has no further events.
    Outputs: ``alerts``, ``late`` events and ``rejected`` lines.
    """
    job = StreamingJob(
        spark, output, threshold=threshold, duration=duration, disorder=disorder
    )
    feed = ingest_csv_feed(job, source, "login", disorder)
    bursts = detect_closed_bursts(
        feed, ["user_id"], is_failure(), duration, threshold, job.shards
    )
    job.append(
        "alerts", bursts.withColumn("msg", burst_alert(duration, "cnt")).drop("cnt")
    )
    return job


def failure_pattern_job(
    spark: SparkSession,
    source: Source,
    output: str,
    duration: int = FAILURE_DURATION,
    disorder: int = LOGIN_OUT_OF_ORDERNESS,
) -> StreamingJob:
    """Alert on two login failures that are consecutive in event time, even if they arrive out of order.

    Outputs: ``alerts``, ``late`` events and ``rejected`` lines.
    """
    job = StreamingJob(spark, output, duration=duration, disorder=disorder)
    feed = ingest_csv_feed(job, source, "login", disorder)
    events = feed.watermarked(select_login_attempts(feed.events))
    pairs = match_adjacent_within(
        events, ["user_id"], col("failed"), col("failed"), duration, job.shards
    )
    alerts = pairs.select(
        "seq", "user_id", "first_time", col("epoch_s").alias("last_time")
    )
    job.append(
        "alerts", alerts.withColumn("msg", event_pair_alert("first_time", "last_time"))
    )
    return job


def failure_arrival_job(
    spark: SparkSession, source: Source, output: str, duration: int = FAILURE_DURATION
) -> StreamingJob:
    """Alert immediately on two login failures of a user that are consecutive in arrival order.

    No watermark applies, so events are never buffered or treated as late.
    Outputs: ``alerts`` and ``rejected`` lines.

    Pairs within a batch are found by the batch operator, which can split a hot key across tasks. Only each user's
    first event in the batch is checked against state, and only the last one updates it.
    """
    job = StreamingJob(spark, output, duration=duration)

    def summarize_batch(records: DataFrame, _: Column) -> DataFrame:
        events = select_login_attempts(filter_valid_records(records))
        pairs = find_failure_pairs(events, ARRIVAL_ORDER, duration)
        boundaries = summarize_batch_boundaries(events, "user_id", col("failed"))
        summaries = pairs.unionByName(boundaries, allowMissingColumns=True).withColumn(
            "tick", lit(None).cast("long")
        )
        return union_routes(
            {PASSED: summaries, REJECTED: filter_invalid_records(records)}
        )

    summaries = route_source(
        job,
        source,
        LINE_SCHEMA,
        partial(parse_feed, feed="login"),
        summarize_batch,
        [REJECTED],
    )
    cross_batch_pairs = match_pairs_across_batches(
        summaries.where(~all_not_null("first_time")), "user_id", duration
    )
    alerts = cross_batch_pairs.union(
        summaries.where(all_not_null("first_time")).select(*cross_batch_pairs.columns)
    )
    job.append("alerts", alerts.withColumn("msg", arrival_pair_alert(duration)))
    return job


def arrival_burst_job(
    spark: SparkSession,
    source: Source,
    output: str,
    threshold: int = BURST_THRESHOLD,
    duration: int = FAILURE_DURATION,
    disorder: int = LOGIN_OUT_OF_ORDERNESS,
) -> StreamingJob:
    """Alert on failure bursts in arrival order: a late failure still counts towards a burst, a late success cancels it.

    Reads typed login events. A burst closes when the maximum event time across all users advances to ``disorder``
    seconds past its deadline, regardless of batch boundaries. Outputs: ``alerts``, ``late`` rows, which are still
    processed, and ``rejected`` rows, which lack a user ID or a timestamp between 1970 and 2099.
    """
    job = StreamingJob(
        spark, output, threshold=threshold, duration=duration, disorder=disorder
    )

    def validate_logins(logins: DataFrame) -> DataFrame:
        reason = when(~all_not_null("user_id", "epoch_s"), "incomplete").when(
            ~is_plausible_epoch("epoch_s"), "bad_clock"
        )
        return logins.withColumn("reason", reason)

    def summarize_batch(records: DataFrame, previous_max_time: Column) -> DataFrame:
        max_seen_time = greatest("newest_seen", previous_max_time, lit(-1))
        events = (
            with_max_seen_time(filter_valid_records(records), "epoch_s")
            .withColumn("clock", max_seen_time)
            .drop("newest_seen")
        )
        runs = aggregate_runs_per_clock(events, "user_id", is_failure()).withColumn(
            "is_event", lit(True)
        )
        heartbeat = filter_valid_records(records).agg(F.max("epoch_s").alias("tick"))
        routes = {
            PASSED: runs.unionByName(heartbeat, allowMissingColumns=True),
            LATE: events.where(col("epoch_s") < col("clock") - disorder),
            REJECTED: records.where(all_not_null("reason")),
        }
        return union_routes(routes)

    feed = Feed.of(
        job,
        route_source(
            job, source, TABLE_SCHEMAS["login_log"], validate_logins, summarize_batch
        ),
        0,
    )
    bursts = detect_bursts_by_arrival(
        feed.watermarked(feed.events),
        "user_id",
        duration + disorder,
        threshold,
        job.shards,
    )
    job.append(
        "alerts",
        bursts.withColumn("msg", burst_alert(duration, "cnt")).withColumnRenamed(
            "cnt", "fail_count"
        ),
    )
    return job


def account_takeover_job(
    spark: SparkSession,
    source: Source,
    output: str,
    failures: int = 3,
    duration: int = 60,
    disorder: int = LOGIN_OUT_OF_ORDERNESS,
) -> StreamingJob:
    """Alert when a successful login directly follows at least ``failures`` failures within ``duration`` seconds.

    Reads typed login events. Outputs: ``alerts``, and the ``late`` and ``rejected`` events.
    """
    job = StreamingJob(
        spark, output, failures=failures, duration=duration, disorder=disorder
    )
    feed = ingest_feed(
        job,
        source,
        TABLE_SCHEMAS["login_log"],
        disorder,
        wanted=all_not_null("user_id"),
    )
    events = feed.watermarked(feed.events)
    is_success = null_safe_equals("event_type", "success")
    alerts = match_after_run(
        events, ["user_id"], is_failure(), is_success, failures, duration, job.shards
    )
    success_time = col("epoch_s").alias("success_time")
    fail_cnt = col("run_length").alias("fail_cnt")
    job.append(
        "alerts",
        alerts.select("seq", "user_id", "ip", success_time, "first_time", fail_cnt),
    )
    return job
