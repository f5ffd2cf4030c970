"""Backfill the core analyses from historical logs into tables partitioned by day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_add,
    unix_date,
)

from clickloom.analyses.ads import cap_offences
from clickloom.analyses.items import ITEM_WINDOW, hot_items
from clickloom.analyses.logins import FAILURE_DURATION, failure_pairs_by_event_time
from clickloom.analyses.orders import PAYMENT_TIMEOUT, pay_status
from clickloom.functions.messages import ORDER_TIMED_OUT
from clickloom.functions.times import DAY, SHOP_UTC_OFFSET, day_of
from clickloom.sinks.versioned import VersionedTable
from clickloom.sources.tables import validate_table_schema, read_table
from clickloom.workspace import run_concurrently

EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Analysis:
    """An analysis with a ``day`` output column. ``before`` and ``after`` are each day's lookback and lookahead in seconds."""

    table: str
    compute: Callable[[DataFrame], DataFrame]
    schema: str
    before: int = 0
    after: int = 0


def _hot_items(behavior: DataFrame) -> DataFrame:
    return hot_items(behavior).withColumn("day", day_of("window_end"))


def _login_pairs(logins: DataFrame) -> DataFrame:
    return failure_pairs_by_event_time(logins).withColumn("day", day_of("last_time"))


def _order_timeouts(orders: DataFrame) -> DataFrame:
    return (
        pay_status(orders)
        .where(col("result") == ORDER_TIMED_OUT)
        .withColumn("day", day_of("create_time"))
    )


ANALYSES = {
    "hot_items": Analysis(
        "behavior_log",
        _hot_items,
        "window_end bigint, row_num bigint, item_id bigint, cnt bigint, day date",
        before=ITEM_WINDOW.size,
    ),
    "ad_warnings": Analysis(
        "ad_click_log",
        cap_offences,
        "user_id bigint, ad_id bigint, clicks bigint, day date",
    ),
    "login_pairs": Analysis(
        "login_log",
        _login_pairs,
        "seq bigint, user_id bigint, first_time bigint, last_time bigint, msg string, day date",
        before=FAILURE_DURATION,
    ),
    "order_timeouts": Analysis(
        "order_log",
        _order_timeouts,
        "seq bigint, order_id bigint, create_time bigint, day date",
        after=PAYMENT_TIMEOUT,
    ),
}


def open_result_table(spark: SparkSession, output: str, name: str) -> VersionedTable:
    """Open the versioned result table for an analysis."""
    return VersionedTable(
        spark, f"{output}/{name}", ANALYSES[name].schema, partition_by="day"
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    output: str,
    analyses: Sequence[str] = tuple(ANALYSES),
    first_day: date | None = None,
    last_day: date | None = None,
    again: bool = False,
    days_per_step: int = 7,
) -> None:
    """Compute and write the ``analyses`` from ``first_day`` to ``last_day``, or for all days by default.

    Results are committed in batches of ``days_per_step`` days, along with each day's input row count. Logs are
    append-only, so a day with an unchanged count is up to date and is skipped. A day that has gained rows, because
    it was incomplete or data arrived late, is overwritten. With ``again``, every day in the range is overwritten.
    """
    unknown_analyses = set(analyses) - ANALYSES.keys()
    if unknown_analyses:
        raise ValueError(
            f"unknown analyses {sorted(unknown_analyses)}; choose from {list(ANALYSES)}"
        )
    run_concurrently(
        spark,
        lambda name: validate_table_schema(spark, data_dir, ANALYSES[name].table),
        analyses,
    )
    first_epoch_day, last_epoch_day = (
        day and (day - EPOCH).days for day in (first_day, last_day)
    )

    def backfill_analysis(name: str) -> None:
        analysis = ANALYSES[name]
        table = open_result_table(spark, output, name)
        log_df = read_table(spark, data_dir, analysis.table)
        processed_counts = dict(table.progress.get("input_rows", {}))
        pending_days = [
            day
            for day in _count_input_rows_by_day(
                log_df, analysis, first_epoch_day, last_epoch_day
            )
            if again or processed_counts.get(day.name) != day.rows
        ]
        for batch_days in batched(pending_days, days_per_step):
            results = analysis.compute(
                _filter_input_range(
                    log_df, analysis, batch_days[0].number, batch_days[-1].number
                )
            )
            batch_counts = {day.name: day.rows for day in batch_days}
            processed_counts |= batch_counts
            table.replace(
                results.where(col("day").cast("string").isin(*batch_counts)),
                batch_counts,
                input_rows=processed_counts,
            )

    run_concurrently(spark, backfill_analysis, dict.fromkeys(analyses))


def _filter_input_range(
    log_df: DataFrame,
    analysis: Analysis,
    first_epoch_day: int | None,
    last_epoch_day: int | None,
) -> DataFrame:
    """Filter to the rows that can affect a range of epoch days, using predicates that can be pushed down to the scan."""
    if first_epoch_day is not None:
        log_df = log_df.where(
            col("epoch_s") >= first_epoch_day * DAY - SHOP_UTC_OFFSET - analysis.before
        )
    if last_epoch_day is not None:
        log_df = log_df.where(
            col("epoch_s")
            < (last_epoch_day + 1) * DAY - SHOP_UTC_OFFSET + analysis.after
        )
    return log_df


def _count_input_rows_by_day(
    log_df: DataFrame,
    analysis: Analysis,
    first_epoch_day: int | None,
    last_epoch_day: int | None,
) -> list[Row]:
    """Return the affected days in the range, sorted, with epoch day (``number``), date (``name``) and input count (``rows``)."""
    affected_day_columns = (
        day_of(try_add("epoch_s", lit(offset)))
        for offset in (-analysis.after, 0, analysis.before)
    )
    affected_days = _filter_input_range(
        log_df, analysis, first_epoch_day, last_epoch_day
    ).select(explode(array_distinct(array(*affected_day_columns))).alias("day"))
    daily_counts = affected_days.dropna().groupBy("day").agg(count("*").alias("rows"))
    day_summaries = daily_counts.select(
        unix_date("day").alias("number"),
        col("day").cast("string").alias("name"),
        "rows",
    )
    in_range = col("number").between(
        *(coalesce(lit(bound), "number") for bound in (first_epoch_day, last_epoch_day))
    )
    return sorted(day_summaries.where(in_range).collect())
