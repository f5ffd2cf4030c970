"""Queries that ingest raw input into typed tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickloom.jobs import ingest
from clickloom.jobs.strict_load import load_valid_files
from clickloom.plans import fragments as sql
from clickloom.plans.archives import (
    archive_access_log_files,
    archive_feed_files,
    archive_topic_by_arrival,
)
from clickloom.sources.schemas import FEED_SCHEMAS
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay
from clickloom.workspace import new_temp_path


def ingest_behavior_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest deduplicated behaviour topic messages into a typed table partitioned by day, and return the table."""
    return replay(
        ingest.behavior_topic_job,
        archive_topic_by_arrival(spark, data_dir),
        output=output,
    ).read("behavior")


INGEST_BEHAVIOR_TOPIC_SQL = (
    f"SELECT *, {sql.day_of('epoch_s')} AS day FROM {sql.BEHAVIOR_MESSAGES}"
)


def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw access logs into a typed request table partitioned by day, and return the table."""
    archive = archive_access_log_files(spark, data_dir, "seq")
    return replay(ingest.access_log_job, archive, output=output, batches=1).read(
        "requests"
    )


INGEST_ACCESS_LOG_SQL = (
    f"SELECT *, {sql.day_of(sql.EPOCH_SECONDS)} AS day FROM {sql.ACCESS_REQUESTS}"
)


def ingest_csv_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the four CSV feeds into one typed table each, and return the union of the tables."""
    archives = (
        archive_feed_files(spark, data_dir, feed, "seq") for feed in FEED_SCHEMAS
    )
    job = replay(ingest.csv_feeds_job, *archives, output=output, batches=1)
    tables = (job.read(feed).withColumn("feed", lit(feed)) for feed in FEED_SCHEMAS)
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    fields = (
        name for name in union_df.columns if name not in ("seq", "feed", "epoch_s")
    )
    return union_df.select("seq", "feed", *fields, "epoch_s")


INGEST_CSV_FEEDS_SQL = f"""
    SELECT * EXCLUDE (epoch_s), epoch_s
    FROM ({" UNION ALL BY NAME ".join((sql.BEHAVIOR_FEED, sql.AD_CLICK_FEED, sql.LOGIN_FEED, sql.ORDER_FEED))})
"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect every malformed line with its origin and the reason, so that it can be repaired and replayed."""
    tables = (
        read_table(spark, data_dir, table_name)
        for table_name in ("csv_lines", "access_lines")
    )
    return ingest.quarantine_bad_lines(
        *tables, output or new_temp_path(spark, "quarantine")
    )


QUARANTINE_BAD_LINES_SQL = f"""
    SELECT 'csv_lines' AS source_table, seq, file_name,
           CASE WHEN feed NOT IN ('behavior', 'ad_click', 'login', 'order') THEN 'unknown_feed'
                WHEN len(string_split(line, ',')) < if(feed IN ('login', 'order'), 4, 5) THEN 'short'
                ELSE 'bad_number' END AS reason,
           line
    FROM csv_lines ANTI JOIN ({INGEST_CSV_FEEDS_SQL}) USING (seq)
    UNION ALL
    SELECT 'access_lines', seq, file_name, if(string_split(line, ' ')[7] <> '', 'bad_time', 'short'), line
    FROM access_lines ANTI JOIN {sql.ACCESS_REQUESTS} USING (seq)
"""


def strict_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the CSV files that have no malformed lines, and return a load summary per file."""
    return load_valid_files(
        read_table(spark, data_dir, "csv_lines"),
        output or new_temp_path(spark, "strict-load"),
    )


STRICT_FILE_LOAD_SQL = f"""
    SELECT file_name, count(*) AS total_lines, count(bad.seq) AS bad_lines, min(bad.seq) AS first_bad_seq,
           if(bad_lines = 0, total_lines, 0) AS loaded_rows
    FROM csv_lines LEFT JOIN (
        SELECT seq FROM ({QUARANTINE_BAD_LINES_SQL}) WHERE source_table = 'csv_lines'
    ) bad ON bad.seq = csv_lines.seq
    GROUP BY file_name
"""
