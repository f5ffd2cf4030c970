"""Streaming jobs for order payment timeouts and receipt reconciliation."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from clickloom.analyses.orders import PAYMENT_TIMEOUT, is_create, is_pay
from clickloom.functions.messages import order_label, order_result
from clickloom.functions.predicates import is_non_empty
from clickloom.functions.times import MINUTE
from clickloom.sources.schemas import TABLE_SCHEMAS
from clickloom.sources.streams import Source
from clickloom.streaming.intake import ingest_feed, ingest_csv_feed
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.joins import interval_join
from clickloom.streaming.sequences import match_followed_within


def order_pay_job(
    spark: SparkSession,
    source: Source,
    output: str,
    limit: int = PAYMENT_TIMEOUT,
    disorder: int = 0,
) -> StreamingJob:
    """Classify each created order as paid in under ``limit`` seconds or timed out.

    Outputs: ``verdicts``, with the labels ``payed`` and ``warning``, ``late`` events and ``rejected`` lines.
    """
    job = StreamingJob(spark, output, limit=limit, disorder=disorder)
    feed = ingest_csv_feed(
        job, source, "order", disorder, wanted=is_create() | is_pay()
    )
    events = feed.watermarked(feed.events.drop("pay_id"))
    created_orders = match_followed_within(
        events, ["order_id"], is_create(), is_pay(), limit, job.shards
    )
    order_results = created_orders.select(
        "seq", "order_id", order_result(col("followed")).alias("result")
    )
    job.append(
        "verdicts",
        order_results.withColumn("label", order_label(col("result"))),
        partition_by=["label"],
    )
    return job


def receipt_match_job(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    limit: int = 15 * MINUTE,
    disorder: int = 0,
) -> StreamingJob:
    """Join payment events and receipts on ``pay_id`` when they are less than ``limit`` seconds apart.

    Outputs: ``payments``, partitioned by ``status`` into ``matched``, ``no_receipt`` and ``no_payment``, and each
    source's late and rejected rows: ``pay_late``, ``pay_rejected``, ``receipt_late`` and ``receipt_rejected``.
    """
    job = StreamingJob(spark, output, limit=limit, disorder=disorder)
    payment_feed = ingest_feed(
        job,
        orders,
        TABLE_SCHEMAS["order_log"],
        disorder,
        wanted=is_pay() & is_non_empty("pay_id"),
        prefix="pay_",
    )
    receipt_feed = ingest_feed(
        job,
        receipts,
        TABLE_SCHEMAS["receipt_log"],
        disorder,
        wanted=is_non_empty("pay_id"),
        prefix="receipt_",
    )
    join_inputs = (
        feed.on_window_clock(feed.events, "epoch_s")
        for feed in (payment_feed, receipt_feed)
    )
    status = when(col("right").isNull(), "no_receipt").when(
        col("left").isNull(), "no_payment"
    )
    payments = interval_join(*join_inputs, "pay_id", limit).select(
        col("left.seq").alias("pay_seq"),
        col("right.seq").alias("receipt_seq"),
        "pay_id",
        "left.order_id",
        "right.pay_channel",
        status.otherwise("matched").alias("status"),
    )
    job.append("payments", payments, partition_by=["status"])
    return job
