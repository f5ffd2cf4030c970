"""Wrap the stored tables as archives for replaying streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, unix_seconds

from clickloom.functions.times import to_seconds
from clickloom.sources.records import parse_access_log, parse_feed, parse_messages
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import Archive


def archive_by_event_time(
    spark: SparkSession, data_dir: str, table_name: str
) -> Archive:
    """Return an archive of a typed log, replayed in event-time order so that no row is late."""
    log_df = read_table(spark, data_dir, table_name)
    return Archive(
        log_df, "epoch_s" if "epoch_s" in log_df.columns else to_seconds("epoch_ms")
    )


def archive_by_arrival(spark: SparkSession, data_dir: str, table_name: str) -> Archive:
    """Return an archive of a typed log, replayed in its original arrival order."""
    return Archive(read_table(spark, data_dir, table_name), "seq")


def archive_feed_files(
    spark: SparkSession, data_dir: str, feed: str, order_col: str = "epoch_s"
) -> Archive:
    """Return an archive of raw CSV feed lines, replayed as text files by ``order_col`` (event time by default)."""
    lines = read_table(spark, data_dir, "csv_lines").where(col("feed") == feed)
    return Archive(parse_feed(lines, feed), order_col, as_text=True)


def archive_access_log_files(
    spark: SparkSession, data_dir: str, order_col: str = "epoch_ms"
) -> Archive:
    """Return an archive of raw access-log lines, replayed as text files by ``order_col`` (event time by default)."""
    return Archive(
        parse_access_log(read_table(spark, data_dir, "access_lines")),
        order_col,
        as_text=True,
    )


def archive_topic_by_event_time(spark: SparkSession, data_dir: str) -> Archive:
    """Return an archive of raw behaviour topic messages, replayed in event-time order so that none is late."""
    messages = read_table(spark, data_dir, "behavior_topic")
    return Archive(
        parse_messages(messages, "behavior").select(*messages.columns, "epoch_s"),
        "epoch_s",
    )


def archive_topic_by_arrival(spark: SparkSession, data_dir: str) -> Archive:
    """Return an archive of raw behaviour topic messages, replayed in broker timestamp order."""
    return Archive(
        read_table(spark, data_dir, "behavior_topic"), unix_seconds("broker_time")
    )
