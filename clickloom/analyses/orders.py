"""Payment status, latency and reconciliation, from the order log and the payment provider's receipts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    median,
    percentile_approx,
    sequence,
    struct,
    when,
)

from clickloom.functions.messages import order_result
from clickloom.functions.predicates import null_safe_equals, is_non_empty, all_not_null
from clickloom.functions.times import (
    MINUTE,
    day_of,
    floor_to,
    hour_end,
    is_safe_epoch,
    time_between,
)
from clickloom.operators.lateness import mark_late
from clickloom.operators.ordered import nearest, with_following
from clickloom.operators.sequences import (
    EVENT_ORDER,
    elapsed_time,
    match_followed_by,
    is_matched_within,
)
from clickloom.workspace import materialize

PAYMENT_TIMEOUT = 15 * MINUTE


def is_create() -> Column:
    """True for order creation events."""
    return null_safe_equals("event_type", "create")


def is_pay() -> Column:
    """True for order payment events."""
    return null_safe_equals("event_type", "pay")


def filter_valid_order_events(orders: DataFrame) -> DataFrame:
    """Keep the events with a non-null order id and timestamp."""
    return orders.where(all_not_null("order_id", "epoch_s"))


def _match_creates_to_payments(orders: DataFrame, *extra_columns: str) -> DataFrame:
    events = filter_valid_order_events(orders).select(
        "order_id", "event_type", *EVENT_ORDER, *extra_columns
    )
    return match_followed_by(events, ["order_id"], is_create(), is_pay())


def pay_status(orders: DataFrame, limit: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Match each create event to its order's next payment, and report whether it was paid in under ``limit`` seconds."""
    return _match_creates_to_payments(orders, "pay_id").select(
        "first.seq",
        "order_id",
        col("first.epoch_s").alias("create_time"),
        col("then.epoch_s").alias("pay_time"),
        "then.pay_id",
        order_result(is_matched_within(limit)).alias("result"),
    )


def verdicts_changed_by_lateness(
    orders: DataFrame, limit: int = PAYMENT_TIMEOUT, disorder: int = 0
) -> DataFrame:
    """Return the create events a streaming job would miss or wrongly time out with a ``disorder``-second watermark delay."""
    flagged = mark_late(
        orders.select("order_id", "event_type", *EVENT_ORDER), "epoch_s", disorder
    )
    events = materialize(
        filter_valid_order_events(flagged).where(is_create() | is_pay()),
        "marked-orders",
    )
    time, is_late = col("epoch_s"), col("late")
    next_pay_times = {
        "any_pay": nearest(when(is_pay(), time)),
        "seen_pay": nearest(when(is_pay() & ~is_late, time)),
    }

    def classify_payment(pay_time_column: str) -> Column:
        return when(time_between(time, pay_time_column) < limit, "paid").otherwise(
            "timeout"
        )

    return (
        with_following(events, ["order_id"], EVENT_ORDER, **next_pay_times)
        .where(is_create())
        .select(
            "seq",
            "order_id",
            classify_payment("any_pay").alias("full_verdict"),
            when(is_late, "missed")
            .otherwise(classify_payment("seen_pay"))
            .alias("live_verdict"),
        )
        .where(col("full_verdict") != col("live_verdict"))
    )


def order_anomalies(orders: DataFrame, limit: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Return the orders with payment anomalies, one row per order and anomaly ``kind``."""
    sort_key = struct(*EVENT_ORDER)
    pay_id = when(is_pay() & is_non_empty("pay_id"), col("pay_id"))
    first_create = col("first_create")
    first_pay = col("first_pay")
    anomaly_rules = {
        "pay_without_create": first_create.isNull(),
        "pay_before_create": first_pay < first_create,
        "pay_after_timeout": time_between(first_create["epoch_s"], first_pay["epoch_s"])
        >= limit,
        "paid_twice": col("several_ids"),
    }
    anomalies = array_compact(
        array(*(when(condition, kind) for kind, condition in anomaly_rules.items()))
    )
    return (
        filter_valid_order_events(orders)
        .where(is_create() | is_pay())
        .groupBy("order_id")
        .agg(
            F.min(when(is_create(), sort_key)).alias("first_create"),
            F.min(when(is_pay(), sort_key)).alias("first_pay"),
            (F.min(pay_id) != F.max(pay_id)).alias("several_ids"),
        )
        .where(first_pay.isNotNull())
        .select(
            "order_id",
            explode(anomalies).alias("kind"),
            first_pay["epoch_s"].alias("first_pay_time"),
        )
    )


def pay_hourly(orders: DataFrame, limit: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Compute the timeout rate and the mean and exact median time to payment, by hour of order creation."""
    # The exact median keeps one counter per distinct wait time, so its state is bounded by `limit`.
    wait_time = when(is_matched_within(limit), elapsed_time())
    create_count = count("*")
    timeout_count = count_if(~is_matched_within(limit))
    return (
        _match_creates_to_payments(orders)
        .groupBy(hour_end("first.epoch_s").alias("window_end"))
        .agg(
            create_count.alias("creates"),
            count(wait_time).alias("paid"),
            timeout_count.alias("timeouts"),
            (timeout_count / create_count).alias("timeout_rate"),
            avg(wait_time).alias("mean_wait_s"),
            median(wait_time).alias("median_wait_s"),
        )
    )


def open_orders_backlog(
    orders: DataFrame, limit: int = PAYMENT_TIMEOUT, step: int = MINUTE
) -> DataFrame:
    """Count the distinct orders awaiting payment at each multiple of ``step`` seconds, omitting times with none."""
    opened_at = when(is_safe_epoch("first.epoch_s"), col("first.epoch_s"))
    closed_at = least("then.epoch_s", opened_at + limit)
    first_tick = floor_to(opened_at + (step - 1), step)
    last_tick = floor_to(closed_at - 1, step)
    return (
        _match_creates_to_payments(orders)
        .where(first_tick <= last_tick)
        .select(
            "order_id",
            explode(sequence(first_tick, last_tick, lit(step))).alias("at_time"),
        )
        .groupBy("at_time")
        .agg(count_distinct("order_id").alias("open_orders"))
    )


def approx_wait_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of the time to payment, including payments after the timeout, to help tune it."""
    wait_times = percentile_approx(
        elapsed_time(), [pct / 100 for pct in percentiles], accuracy=10_000
    )
    return (
        _match_creates_to_payments(orders)
        .where(col("then").isNotNull())
        .groupBy(day_of("first.epoch_s").alias("day"))
        .agg(
            count("*").alias("cnt"),
            arrays_zip(lit(list(percentiles)), wait_times).alias("percentiles"),
        )
        .select("day", "cnt", inline("percentiles").alias("pct", "wait_s"))
        .select("day", "pct", "cnt", "wait_s")
    )


def filter_valid_payments(df: DataFrame) -> DataFrame:
    """Keep the payment events or receipts with a non-empty payment id and a non-null timestamp."""
    return df.where(is_non_empty("pay_id") & all_not_null("epoch_s"))


def reconcile_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Full outer join each payment id's first payment and first receipt, with a ``status`` flagging a missing side."""

    def get_first_per_pay_id(
        df: DataFrame, detail_column: str, prefix: str
    ) -> DataFrame:
        first = F.min(struct(*EVENT_ORDER, detail_column))
        columns = first[detail_column].alias(detail_column), first["epoch_s"].alias(
            f"{prefix}_time"
        )
        return (
            filter_valid_payments(df)
            .groupBy("pay_id")
            .agg(*columns, count("*").alias(f"{prefix}_rows"))
        )

    status = when(col("receipt_rows") == 0, "no_receipt").when(
        col("pay_rows") == 0, "no_payment"
    )
    return (
        get_first_per_pay_id(orders.where(is_pay()), "order_id", "pay")
        .join(
            get_first_per_pay_id(receipts, "pay_channel", "receipt"), "pay_id", "full"
        )
        .select(
            "pay_id",
            "order_id",
            "pay_time",
            "pay_channel",
            "receipt_time",
            "pay_rows",
            "receipt_rows",
        )
        .fillna(0, ["pay_rows", "receipt_rows"])
        .withColumn("status", status.otherwise("matched"))
    )
