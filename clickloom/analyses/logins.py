"""Brute-force and password-spraying detection on the login log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from clickloom.functions.messages import (
    arrival_pair_alert,
    burst_alert,
    event_pair_alert,
)
from clickloom.functions.predicates import null_safe_equals, is_non_empty, all_not_null
from clickloom.functions.times import MINUTE, SlidingWindow
from clickloom.operators.bursts import detect_bursts
from clickloom.operators.lateness import mark_late
from clickloom.operators.sequences import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    match_adjacent,
    is_matched_within,
)
from clickloom.operators.windows import deduplicate_spans, sum_spans, to_spans

FAILURE_DURATION = 2
BURST_THRESHOLD = 2
LOGIN_OUT_OF_ORDERNESS = 3
SPRAY_WINDOW = SlidingWindow(size=10 * MINUTE, slide=MINUTE)


def is_failure() -> Column:
    """True for failed logins. Any other event, including one with a null type, breaks a run of failures."""
    return null_safe_equals("event_type", "fail")


def select_login_attempts(logins: DataFrame) -> DataFrame:
    """Keep the events with a non-null user and timestamp, and derive the ``failed`` flag for the per-user rules."""
    return logins.where(all_not_null("user_id", "epoch_s")).select(
        "user_id", "epoch_s", "seq", is_failure().alias("failed")
    )


def failure_bursts(
    logins: DataFrame,
    duration: int = FAILURE_DURATION,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Find bursts of more than ``threshold`` consecutive failures within ``duration`` seconds of the first."""
    bursts = detect_bursts(
        select_login_attempts(logins), ["user_id"], col("failed"), duration, threshold
    )
    return bursts.withColumnRenamed("cnt", "fail_count").withColumn(
        "msg", burst_alert(duration, "fail_count")
    )


def find_failure_pairs(
    attempts: DataFrame, order_by: Sequence[str], duration: int = FAILURE_DURATION
) -> DataFrame:
    """Find consecutive failures in :func:`select_login_attempts` output, by ``order_by``, under ``duration`` seconds apart."""
    pairs = match_adjacent(
        attempts, ["user_id"], col("failed"), col("failed"), order_by
    ).where(is_matched_within(duration))
    return pairs.select(
        "then.seq",
        "user_id",
        col("first.epoch_s").alias("first_time"),
        col("then.epoch_s").alias("last_time"),
    )


def failure_pairs_by_event_time(
    logins: DataFrame, duration: int = FAILURE_DURATION
) -> DataFrame:
    """Alert on two consecutive failures in event-time order. Three failures in quick succession raise two alerts."""
    pairs = find_failure_pairs(select_login_attempts(logins), EVENT_ORDER, duration)
    return pairs.withColumn("msg", event_pair_alert("first_time", "last_time"))


def failure_pairs_by_arrival(
    logins: DataFrame, duration: int = FAILURE_DURATION
) -> DataFrame:
    """Alert on two consecutive failures in arrival order. An older failure that arrives second always alerts."""
    return find_failure_pairs(
        select_login_attempts(logins), ARRIVAL_ORDER, duration
    ).withColumn("msg", arrival_pair_alert(duration))


def label_late_logins(
    logins: DataFrame, disorder: int = LOGIN_OUT_OF_ORDERNESS
) -> DataFrame:
    """Label each event ``late`` or ``on_time`` for a streaming job with a watermark delay of ``disorder`` seconds."""
    label = when(col("late"), "late").otherwise("on_time")
    return (
        mark_late(logins, "epoch_s", disorder).withColumn("label", label).drop("late")
    )


def compare_detectors(logins: DataFrame, duration: int = FAILURE_DURATION) -> DataFrame:
    """Count alerts per user for each of the three detection rules, to show where they disagree."""
    alerts_by_rule = {
        "bursts": failure_bursts(logins, duration),
        "arrival_pairs": failure_pairs_by_arrival(logins, duration),
        "event_pairs": failure_pairs_by_event_time(logins, duration),
    }
    labeled_alerts = (
        alerts.select("user_id", lit(rule).alias("rule"))
        for rule, alerts in alerts_by_rule.items()
    )
    counts = (count_if(col("rule") == rule).alias(rule) for rule in alerts_by_rule)
    return reduce(DataFrame.unionByName, labeled_alerts).groupBy("user_id").agg(*counts)


def spray_addresses(
    logins: DataFrame, window: SlidingWindow = SPRAY_WINDOW, min_users: int = 10
) -> DataFrame:
    """Find IPs with failed logins on at least ``min_users`` accounts in one window, which per-user rules miss."""
    failures = logins.where(
        is_failure() & all_not_null("user_id", "epoch_s") & is_non_empty("ip")
    )
    user_spans = to_spans(
        failures, ["ip", "user_id"], "epoch_s", window, cnt=lit(1), fail_cnt=lit(0)
    )
    distinct_user_spans = deduplicate_spans(user_spans, ["ip"], "user_id", window)
    failure_spans = to_spans(
        failures, ["ip"], "epoch_s", window, cnt=lit(0), fail_cnt=lit(1)
    )
    return (
        sum_spans(distinct_user_spans.unionByName(failure_spans), ["ip"], window)
        .where(col("cnt") >= min_users)
        .select("ip", "window_end", col("cnt").alias("user_cnt"), "fail_cnt")
    )
