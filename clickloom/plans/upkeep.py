"""Queries that audit log delivery and backfill daily results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clickloom.analyses import audits
from clickloom.jobs.backfill import ANALYSES, backfill, open_result_table
from clickloom.plans import fragments as sql
from clickloom.plans.ads import NUMBERED_CLICKS
from clickloom.plans.items import HOT_ITEMS_SQL
from clickloom.plans.logins import LOGIN_FAIL_PAIRS_EVENT_SQL
from clickloom.plans.orders import ORDER_PAY_STATUS_SQL
from clickloom.sources.tables import read_table
from clickloom.workspace import new_temp_path, run_concurrently


def daily_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the item, ad, login and order results by day and return row counts per result and day."""
    output = output or new_temp_path(spark, "backfill")
    backfill(spark, data_dir, output)
    result_dfs = (
        open_result_table(spark, output, name)
        .read()
        .select(lit(name).alias("result_name"), "day")
        for name in ANALYSES
    )
    return (
        reduce(DataFrame.union, result_dfs)
        .groupBy("result_name", "day")
        .agg(count("*").alias("row_count"))
    )


DAILY_BACKFILL_SQL = f"""
    SELECT result_name, {sql.day_of("epoch_s")} AS day, count(*) AS row_count
    FROM (
        SELECT 'hot_items' AS result_name, window_end AS epoch_s FROM ({HOT_ITEMS_SQL})
        UNION ALL SELECT 'ad_warnings', epoch_s FROM {NUMBERED_CLICKS} WHERE click_no = 101
        UNION ALL SELECT 'login_pairs', last_time FROM ({LOGIN_FAIL_PAIRS_EVENT_SQL})
        UNION ALL SELECT 'order_timeouts', create_time FROM ({ORDER_PAY_STATUS_SQL}) WHERE result = 'timeout'
    )
    GROUP BY ALL
"""


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each log arrives and how many rows its streaming jobs would drop as late."""

    def audit_log(name: str) -> DataFrame:
        return audits.disorder_audit(
            read_table(spark, data_dir, name), name, audits.MAX_OUT_OF_ORDERNESS[name]
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, audit_log, audits.MAX_OUT_OF_ORDERNESS)
    )


LATE_ROWS_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{log_name}' AS log_name, count(*) AS total_rows, count(*) FILTER (millis IS NULL) AS untimed_rows,
           count(*) FILTER (behind > 0) AS disordered_rows, count(*) FILTER (behind > {watermark_delay_ms}) AS late_rows,
           max(greatest(behind, 0)) FILTER (millis IS NOT NULL) AS max_lag_ms
    FROM (SELECT {epoch_ms_expr} AS millis, max({epoch_ms_expr}) OVER {sql.PRECEDING_ARRIVALS_WINDOW} - {epoch_ms_expr} AS behind FROM {log_name})
    """
    for log_name, epoch_ms_expr, watermark_delay_ms in (
        ("behavior_log", "epoch_s * 1000", 0),
        ("page_requests", "epoch_ms", 60000),
        ("marketing_events", "epoch_ms", 0),
        ("ad_click_log", "epoch_s * 1000", 0),
        ("login_log", "epoch_s * 1000", 3000),
        ("order_log", "epoch_s * 1000", 0),
    )
)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the consumed topic for missing and redelivered messages and return the offsets to resume from."""
    return audits.topic_offset_audit(read_table(spark, data_dir, "behavior_topic"))


TOPIC_OFFSET_AUDIT_SQL = """
    SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
           count(DISTINCT msg_offset) AS messages, count(*) - messages AS redeliveries,
           next_offset - first_offset - messages AS missing_offsets, greatest(max(step) - 1, 0) AS longest_gap
    FROM (
        SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
        FROM behavior_topic
    )
    GROUP BY msg_partition
"""
