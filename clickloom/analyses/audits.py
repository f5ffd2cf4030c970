"""Log delivery audits: out-of-order events, missing messages and redeliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_multiply

from clickloom.analyses.logins import LOGIN_OUT_OF_ORDERNESS
from clickloom.analyses.pages import PAGE_OUT_OF_ORDERNESS
from clickloom.functions.times import floor_to
from clickloom.operators.lateness import event_time_lag, with_max_seen_time

# Default watermark delay, in seconds, for each log's streaming jobs.
MAX_OUT_OF_ORDERNESS = {
    "behavior_log": 0,
    "page_requests": PAGE_OUT_OF_ORDERNESS,
    "marketing_events": 0,
    "ad_click_log": 0,
    "login_log": LOGIN_OUT_OF_ORDERNESS,
    "order_log": 0,
}

# A topic has few partitions, so each is pre-aggregated in blocks of this many offsets to increase parallelism.
OFFSETS_PER_BLOCK = 2**16


def disorder_audit(log: DataFrame, log_name: str, watermark_delay: int) -> DataFrame:
    """Summarise a log's out-of-order events in one row, including how many a streaming job would drop as late."""
    event_time_ms = (
        col("epoch_ms")
        if "epoch_ms" in log.columns
        else try_multiply("epoch_s", lit(1000))
    )
    lag = event_time_lag("time")
    return with_max_seen_time(
        log.select("seq", event_time_ms.alias("time")), "time"
    ).agg(
        lit(log_name).alias("log_name"),
        count("*").alias("total_rows"),
        count_if(col("time").isNull()).alias("untimed_rows"),
        count_if(lag > 0).alias("disordered_rows"),
        count_if(lag > watermark_delay * 1000).alias("late_rows"),
        F.max(lag).alias("max_lag_ms"),
    )


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Count each partition's messages, redeliveries and missing offsets, and return the offset to resume from."""
    offset = col("msg_offset")
    first_offset = col("first_offset")
    next_offset = col("next_offset")

    def merge_ranges(ranges: DataFrame, *group_keys: str) -> DataFrame:
        gap_before = first_offset - F.lag(next_offset).over(
            Window.partitionBy(*group_keys).orderBy(first_offset)
        )
        return (
            ranges.withColumn("longest_gap", greatest("longest_gap", gap_before))
            .groupBy(*group_keys)
            .agg(
                F.min(first_offset).alias("first_offset"),
                F.max(next_offset).alias("next_offset"),
                F.sum("messages").alias("messages"),
                F.sum("redeliveries").alias("redeliveries"),
                (F.max(next_offset) - F.min(first_offset) - F.sum("messages")).alias(
                    "missing_offsets"
                ),
                F.max("longest_gap").alias("longest_gap"),
            )
        )

    single_offset_ranges = (
        messages.groupBy("msg_partition", offset)
        .count()
        .select(
            "msg_partition",
            floor_to(offset, OFFSETS_PER_BLOCK).alias("block"),
            offset.alias("first_offset"),
            (offset + 1).alias("next_offset"),
            lit(1).alias("messages"),
            (col("count") - 1).alias("redeliveries"),
            lit(0).alias("longest_gap"),
        )
    )
    return merge_ranges(
        merge_ranges(single_offset_ranges, "msg_partition", "block"), "msg_partition"
    )
