"""Incremental merges that keep tables up to date without recomputing history.

Each table commits its progress together with its data. Merges are idempotent,
and an interrupted merge leaves the table unchanged.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when

from clickloom.analyses.ads import CAP_KEYS, CLICK_CAP, cap_offences
from clickloom.analyses.items import BEHAVIORS, item_daily_counts
from clickloom.analyses.orders import is_create, is_pay, filter_valid_order_events
from clickloom.functions.times import floor_div
from clickloom.operators.skew import compute_range_boundaries
from clickloom.sinks.versioned import VersionedTable
from clickloom.workspace import materialize

# Orders are bucketed by ID range. IDs increase over time, so an increment rewrites only a few buckets.
ORDERS_PER_RANGE = 2**16
ORDER_BUCKETS = 1024


def open_order_state_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of each order's current state."""
    schema = (
        "order_id bigint, created_time bigint, paid_time bigint, pay_id string, last_type string, "
        "last_time bigint, event_count bigint, paid_seq bigint, last_seq bigint, bucket bigint"
    )
    return VersionedTable(spark, path, schema, partition_by="bucket")


def merge_order_events(
    table: VersionedTable, orders: DataFrame, increments: int = 1
) -> None:
    """Upsert unprocessed events into the order state table. Late events never overwrite newer state."""

    def to_state_rows(events: DataFrame) -> DataFrame:
        return filter_valid_order_events(events).select(
            "order_id",
            when(is_create(), col("epoch_s")).alias("created_time"),
            when(is_pay(), col("epoch_s")).alias("paid_time"),
            when(is_pay(), col("seq")).alias("paid_seq"),
            when(is_pay(), col("pay_id")).alias("pay_id"),
            col("epoch_s").alias("last_time"),
            col("seq").alias("last_seq"),
            col("event_type").alias("last_type"),
            lit(1).alias("event_count"),
            pmod(floor_div("order_id", ORDERS_PER_RANGE), lit(ORDER_BUCKETS)).alias(
                "bucket"
            ),
        )

    def merge_states(states: DataFrame) -> DataFrame:
        payment = when(
            col("paid_time").isNotNull(), struct("paid_time", "paid_seq", "pay_id")
        )
        merged = states.groupBy("bucket", "order_id").agg(
            F.min("created_time").alias("created_time"),
            F.min(payment).alias("payment"),
            F.max(struct("last_time", "last_seq", "last_type")).alias("latest"),
            F.sum("event_count").alias("event_count"),
        )
        return merged.select("*", "payment.*", "latest.*")

    _merge_new_rows(table, orders, increments, to_state_rows, merge_states)


def open_item_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of behaviour counts per day and item."""
    count_fields = ", ".join(f"{name}_cnt bigint" for name in BEHAVIORS)
    return VersionedTable(
        spark, path, f"day date, item_id bigint, {count_fields}", partition_by="day"
    )


def merge_item_counts(
    table: VersionedTable, behavior: DataFrame, increments: int = 1
) -> None:
    """Add unprocessed events to the counts in their day partitions, however old. Other partitions are not rewritten."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("day", "item_id").agg(
            *(_sum_of(f"{name}_cnt") for name in BEHAVIORS)
        )

    _merge_new_rows(table, behavior, increments, item_daily_counts, sum_counts)


def open_blacklist_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the persistent blacklist of user and ad pairs."""
    schema = "user_id bigint, ad_id bigint, first_day date, last_day date, offence_days bigint, dropped_clicks bigint"
    return VersionedTable(spark, path, schema)


def merge_offenders(
    table: VersionedTable,
    clicks: DataFrame,
    cap: int = CLICK_CAP,
    before: date | None = None,
) -> None:
    """Upsert click cap offenders into the blacklist for each day in ``clicks`` that has not been merged yet.

    A day is merged only once, so it must be complete: pass today as ``before`` to defer it to a later run.
    The blacklist is rewritten once, regardless of the number of new days.
    """
    merged_days = table.progress.get("days", [])
    day = col("day")
    offences = cap_offences(clicks, cap).where(~day.cast("string").isin(merged_days))
    offences = materialize(
        offences.where(day < before) if before else offences.dropna(), "offences"
    )
    new_days = sorted(
        row[0] for row in offences.select(day.cast("string")).distinct().collect()
    )
    if not new_days:
        return
    new_entries = offences.select(
        *CAP_KEYS, day, day, lit(1), col("clicks") - cap
    ).toDF(*table.schema.names)
    day_bounds = F.min("first_day").alias("first_day"), F.max("last_day").alias(
        "last_day"
    )
    totals = _sum_of("offence_days"), _sum_of("dropped_clicks")
    table.replace(
        new_entries.union(table.read()).groupBy(*CAP_KEYS).agg(*day_bounds, *totals),
        days=[*merged_days, *new_days],
    )


def _merge_new_rows(
    table: VersionedTable,
    events: DataFrame,
    increments: int,
    transform_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge events above the table's ``seq`` high-water mark, rewriting only the affected partitions."""

    def get_unprocessed_events() -> DataFrame:
        return (
            events.where(col("seq") > table.progress["seq"])
            if "seq" in table.progress
            else events
        )

    max_seq = get_unprocessed_events().agg(F.max("seq")).first()[0]
    if max_seq is None:
        return
    for upper_bound in sorted(
        {
            *compute_range_boundaries(get_unprocessed_events(), "seq", increments),
            max_seq,
        }
    ):
        updates = transform_fn(
            get_unprocessed_events().where(col("seq") <= upper_bound)
        )
        affected_partitions = [
            row[0]
            for row in updates.select(col(table.partition_by).cast("string"))
            .distinct()
            .collect()
        ]
        table.replace(
            merge_fn(updates.unionByName(table.read(affected_partitions))),
            affected_partitions,
            seq=upper_bound,
        )


def _sum_of(name: str) -> Column:
    return F.sum(name).alias(name)
