"""Queries on order payments and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.analyses import orders
from clickloom.functions.messages import order_label
from clickloom.jobs import orders as jobs
from clickloom.jobs.merges import merge_order_events, open_order_state_table
from clickloom.plans import fragments as sql
from clickloom.plans.archives import archive_by_event_time, archive_feed_files
from clickloom.sinks.outputs import write_by_label
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay
from clickloom.workspace import new_temp_path

_EVENTS = "(SELECT * FROM order_log WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL)"
_PAYS = "(SELECT * FROM order_log WHERE event_type = 'pay' AND pay_id <> '' AND epoch_s IS NOT NULL)"
_RECEIPTS = "(SELECT * FROM receipt_log WHERE pay_id <> '' AND epoch_s IS NOT NULL)"


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def _order_statuses_sql(events: str) -> str:
    return f"""
        SELECT c.seq, c.order_id, c.epoch_s AS create_time, p.epoch_s AS pay_time, p.pay_id,
               CASE WHEN p.epoch_s - c.epoch_s < 900 THEN 'payed successfully' ELSE 'timeout' END AS result
        FROM (SELECT * FROM {events} WHERE event_type = 'create' AND order_id IS NOT NULL AND epoch_s IS NOT NULL) c
        LEFT JOIN (SELECT * FROM {events} WHERE event_type = 'pay' AND epoch_s IS NOT NULL) p
            ON p.order_id = c.order_id AND (p.epoch_s, p.seq) > (c.epoch_s, c.seq)
        QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.epoch_s, p.seq) = 1
    """


def order_pay_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each created order to its first payment and write the results partitioned by status (paid or timed out)."""
    statuses = orders.pay_status(_read_orders(spark, data_dir)).withColumn(
        "label", order_label(col("result"))
    )
    return write_by_label(
        statuses, output or new_temp_path(spark, "order-verdicts")
    ).drop("label")


ORDER_PAY_STATUS_SQL = _order_statuses_sql("order_log")


def order_pay_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the order feed through the streaming payment job and return both paid and timed-out orders."""
    return replay(
        jobs.order_pay_job, archive_feed_files(spark, data_dir, "order"), output=output
    ).read("verdicts")


ORDER_PAY_JOB_SQL = f"""
    SELECT seq, order_id, result, CASE WHEN result = 'timeout' THEN 'warning' ELSE 'payed' END AS label
    FROM ({_order_statuses_sql(sql.ORDER_FEED)})
"""


def order_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert the order log into the order state table and return each order's current state."""
    table = open_order_state_table(spark, output or new_temp_path(spark, "order-state"))
    merge_order_events(table, _read_orders(spark, data_dir), increments=3)
    return table.read().drop("paid_seq", "last_seq", "bucket")


ORDER_STATE_UPSERT_SQL = f"""
    SELECT order_id, min(epoch_s) FILTER (event_type = 'create') AS created_time,
           min(epoch_s) FILTER (event_type = 'pay') AS paid_time,
           first(pay_id ORDER BY epoch_s, seq) FILTER (event_type = 'pay') AS pay_id,
           last(event_type ORDER BY epoch_s, seq) AS last_type, max(epoch_s) AS last_time, count(*) AS event_count
    FROM {_EVENTS} GROUP BY ALL
"""


def order_verdicts_changed_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that a streaming job assuming ascending event times would wrongly time out or miss."""
    return orders.verdicts_changed_by_lateness(_read_orders(spark, data_dir))


_ORDERS_ON_TIME = f"(SELECT * FROM order_log QUALIFY (epoch_s < max(epoch_s) OVER {sql.PRECEDING_ARRIVALS_WINDOW}) IS NOT TRUE)"
ORDER_VERDICTS_CHANGED_BY_LATENESS_SQL = f"""
    SELECT seq, whole.order_id, replace(whole.result, 'payed successfully', 'paid') AS full_verdict,
           coalesce(replace(live.result, 'payed successfully', 'paid'), 'missed') AS live_verdict
    FROM ({ORDER_PAY_STATUS_SQL}) whole LEFT JOIN ({_order_statuses_sql(_ORDERS_ON_TIME)}) live USING (seq)
    WHERE full_verdict <> live_verdict
"""


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders paid without a create event, before creation, after the timeout, or more than once."""
    return orders.order_anomalies(_read_orders(spark, data_dir))


ORDER_ANOMALIES_SQL = f"""
    WITH firsts AS (
        SELECT * FROM {_EVENTS} QUALIFY row_number() OVER (PARTITION BY order_id, event_type ORDER BY epoch_s, seq) = 1
    ), findings AS (
        SELECT p.order_id, p.epoch_s AS first_pay_time, unnest([
            CASE WHEN c.seq IS NULL THEN 'pay_without_create'
                 WHEN (p.epoch_s, p.seq) < (c.epoch_s, c.seq) THEN 'pay_before_create'
                 WHEN p.epoch_s >= c.epoch_s + 900 THEN 'pay_after_timeout' END,
            CASE WHEN (SELECT count(DISTINCT pay_id) FROM {_PAYS} WHERE order_id = p.order_id) > 1 THEN 'paid_twice' END
        ]) AS kind
        FROM firsts p LEFT JOIN firsts c ON c.order_id = p.order_id AND c.event_type = 'create'
        WHERE p.event_type = 'pay'
    )
    SELECT order_id, kind, first_pay_time FROM findings WHERE kind IS NOT NULL
"""


def order_pay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the timeout rate and time to payment by hour of order creation."""
    return orders.pay_hourly(_read_orders(spark, data_dir))


ORDER_PAY_HOURLY_SQL = f"""
    SELECT window_end, count(*) AS creates, count(wait) AS paid, creates - paid AS timeouts,
           timeouts / creates AS timeout_rate, avg(wait) AS mean_wait_s, median(wait::DOUBLE) AS median_wait_s
    FROM (
        SELECT {sql.explode_window_ends("create_time", 3600, 3600)},
               CASE WHEN result <> 'timeout' THEN pay_time - create_time END AS wait
        FROM ({ORDER_PAY_STATUS_SQL})
    )
    GROUP BY window_end
"""


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return orders.open_orders_backlog(_read_orders(spark, data_dir))


OPEN_ORDERS_BACKLOG_SQL = f"""
    SELECT window_end AS at_time, count(DISTINCT order_id) AS open_orders
    FROM (SELECT *, {sql.explode_window_ends("create_time - 1", 900, 60)} FROM ({ORDER_PAY_STATUS_SQL}))
    WHERE result = 'timeout' OR window_end < pay_time
    GROUP BY ALL
"""


def approx_pay_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the time from order to payment."""
    return orders.approx_wait_percentiles(_read_orders(spark, data_dir))


EXACT_DAILY_WAITS_SQL = f"""
    SELECT {sql.day_of("create_time")} AS day, list_sort(list(pay_time - create_time)) AS waits
    FROM ({ORDER_PAY_STATUS_SQL}) WHERE pay_time IS NOT NULL GROUP BY ALL
"""


def pay_receipt_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile payments with receipts and write the results partitioned by match status."""
    payments = orders.reconcile_receipts(
        _read_orders(spark, data_dir), read_table(spark, data_dir, "receipt_log")
    )
    return write_by_label(
        payments, output or new_temp_path(spark, "reconciliation"), "status"
    )


PAY_RECEIPT_RECONCILIATION_SQL = f"""
    SELECT pay_id, order_id, pay_time, pay_channel, receipt_time, coalesce(p.n, 0) AS pay_rows,
           coalesce(r.n, 0) AS receipt_rows,
           CASE WHEN r.n IS NULL THEN 'no_receipt' WHEN p.n IS NULL THEN 'no_payment' ELSE 'matched' END AS status
    FROM (
        SELECT pay_id, first(order_id ORDER BY epoch_s, seq) AS order_id, min(epoch_s) AS pay_time, count(*) AS n
        FROM {_PAYS} GROUP BY ALL
    ) p FULL JOIN (
        SELECT pay_id, first(pay_channel ORDER BY epoch_s, seq) AS pay_channel, min(epoch_s) AS receipt_time,
               count(*) AS n
        FROM {_RECEIPTS} GROUP BY ALL
    ) r USING (pay_id)
"""


def pay_receipt_match_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay payments and receipts through the 15-minute interval join and return matched and unmatched rows."""
    archives = (
        archive_by_event_time(spark, data_dir, table)
        for table in ("order_log", "receipt_log")
    )
    return replay(jobs.receipt_match_job, *archives, output=output).read("payments")


PAY_RECEIPT_MATCH_STREAM_SQL = f"""
    SELECT p.seq AS pay_seq, r.seq AS receipt_seq, coalesce(p.pay_id, r.pay_id) AS pay_id, order_id, pay_channel,
           CASE WHEN r.seq IS NULL THEN 'no_receipt' WHEN p.seq IS NULL THEN 'no_payment' ELSE 'matched' END AS status
    FROM {_PAYS} p FULL JOIN {_RECEIPTS} r ON p.pay_id = r.pay_id AND abs(p.epoch_s - r.epoch_s) < 900
"""
