"""Loading CSV files all or nothing: one malformed line refuses its whole file, but no other file."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickloom.operators.skew import find_hot_keys, salted_join
from clickloom.sinks import files
from clickloom.sinks.outputs import append_batch, read_output
from clickloom.sources.records import validate_feed_lines, parse_feed
from clickloom.sources.schemas import FEED_SCHEMAS
from clickloom.workspace import run_concurrently

LOAD_LOG = "file_name string, total_lines bigint, bad_lines bigint, first_bad_seq bigint, loaded_rows bigint"


def load_valid_files(lines: DataFrame, output: str) -> DataFrame:
    """Load the files in ``lines`` that have no malformed lines and are not loaded yet. Return this run's load log entries.

    Each feed is written to ``<output>/<feed>``. Later runs revalidate rejected files, as they may have been
    fixed. Validation results are written before any data, and the entry in ``<output>/load_log`` after all of
    it, so an interrupted run is completed by the next one.
    """
    spark = lines.sparkSession
    run_id = len(files.list_names(spark, f"{output}/load_log"))
    large_files = find_hot_keys(lines, ["file_name"])

    def join_with_valid_files(file_stats: DataFrame, how: str) -> DataFrame:
        valid_files = file_stats.where(col("bad_lines") == 0).select("file_name")
        return salted_join(lines, valid_files, ["file_name"], how, large_files)

    lines_by_file = validate_feed_lines(
        join_with_valid_files(read_load_log(spark, output), "left_anti")
    ).groupBy("file_name")
    file_stats = lines_by_file.agg(
        count("*").alias("total_lines"),
        count("reason").alias("bad_lines"),
        F.min(when(col("reason").isNotNull(), col("seq"))).alias("first_bad_seq"),
    )
    file_stats = append_batch(file_stats, f"{output}/verdicts", run_id)
    lines_to_load = join_with_valid_files(file_stats, "left_semi")

    def load_feed(feed: str) -> DataFrame:
        records = parse_feed(
            lines_to_load.where(col("feed") == feed).select("seq", "file_name", "line"),
            feed,
        )
        return append_batch(
            records.drop("line", "reason"), f"{output}/{feed}", run_id
        ).select("file_name")

    loaded_rows = reduce(
        DataFrame.union, run_concurrently(spark, load_feed, FEED_SCHEMAS)
    )
    loaded_counts = loaded_rows.groupBy("file_name").agg(
        count("*").alias("loaded_rows")
    )
    log_entries = file_stats.join(loaded_counts, "file_name", "left").fillna(
        0, ["loaded_rows"]
    )
    return append_batch(log_entries, f"{output}/load_log", run_id)


def read_load_log(spark: SparkSession, output: str) -> DataFrame:
    """Return the per-file load log entries of all completed runs."""
    return read_output(spark, f"{output}/load_log", LOAD_LOG)


def read_loaded_feed(spark: SparkSession, output: str, feed: str) -> DataFrame:
    """Return the rows loaded for one feed, each with its source file name."""
    return read_output(
        spark, f"{output}/{feed}", f"seq bigint, file_name string, {FEED_SCHEMAS[feed]}"
    )
