"""Parquet, text and console sinks, including partitioned writes and idempotent batch appends."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.sinks import files


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet output with exactly the columns of ``schema``. Returns an empty DataFrame for a missing path."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return read_output(rows.sparkSession, path, rows.schema)


def write_by_label(rows: DataFrame, path: str, label: str = "label") -> DataFrame:
    """Write rows to the partitions ``<path>/<label>=<value>`` in one pass and read them all back."""
    return write_table(rows, path, [label])


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Atomically append a batch to a Parquet output and return the stored batch.

    The write is idempotent: an existing batch is left unchanged, so a job can safely retry it after a restart.
    """
    _write_batch_idempotently(rows.sparkSession, rows.write.parquet, path, batch_id)
    return read_output(rows.sparkSession, batch_path(path, batch_id), rows.schema)


def append_text(lines: DataFrame, path: str, batch_id: int) -> None:
    """Like :func:`append_batch`, for a single column of text."""
    _write_batch_idempotently(lines.sparkSession, lines.write.text, path, batch_id)


def append_parts(
    rows: DataFrame,
    column: str,
    path: str,
    batch_id: int,
    output_paths: Mapping[str, str] | None = None,
) -> list[str]:
    """Partition a batch by ``column`` in one pass and append to ``<path>/<column>=<value>`` or ``output_paths[value]``.

    Each partition is appended atomically and idempotently, as in :func:`append_batch`. Returns the batch
    directories created by this call.
    """
    spark = rows.sparkSession
    staging_dir = f"{path}/_staging/{uuid.uuid4().hex}"
    added_dirs = []
    rows.write.partitionBy(column).parquet(staging_dir)
    for partition in files.list_names(spark, staging_dir):
        batch_dir = batch_path(
            (
                output_paths[partition.removeprefix(f"{column}=")]
                if output_paths
                else f"{path}/{partition}"
            ),
            batch_id,
        )
        if not files.exists(spark, batch_dir):
            files.publish(spark, f"{staging_dir}/{partition}", batch_dir)
            added_dirs.append(batch_dir)
    files.delete_temp_path(spark, staging_dir)
    return added_dirs


def _write_batch_idempotently(
    spark: SparkSession, write_fn: Callable[[str], None], path: str, batch_id: int
) -> None:
    if not files.exists(spark, batch_path(path, batch_id)):
        staging_dir = f"{path}/_staging/{uuid.uuid4().hex}"
        write_fn(staging_dir)
        files.publish(spark, staging_dir, batch_path(path, batch_id))


def batch_path(path: str, batch_id: int) -> str:
    """Return the output directory for a batch. IDs are zero-padded so that names sort in batch order."""
    return f"{path}/batch={batch_id:010d}"


def sort_reports_by_window(reports: DataFrame) -> DataFrame:
    """Select the report text sorted by window end, so that output file name order matches window order."""
    return reports.orderBy("window_end").select("report")


def write_reports(reports: DataFrame, output: str) -> DataFrame:
    """Write window reports to ``<output>/table`` (Parquet) and ``<output>/text``, and return the table."""
    stored_df = write_table(reports, f"{output}/table")
    sort_reports_by_window(stored_df).write.text(f"{output}/text")
    return stored_df


def write_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Log job or model metrics and write them to a JSON file."""
    logging.getLogger(__name__).info("%s: %s", path, metrics)
    files.write_text(spark, path, json.dumps(metrics, indent=2))


def print_rows(rows: DataFrame, label: str | None = None) -> None:
    """Print the first rows of a DataFrame to the console."""
    _with_output_label(rows, label).show(truncate=False)


def console_writer(rows: DataFrame, label: str | None = None) -> DataStreamWriter:
    """Return an unstarted stream writer that prints the first rows of each micro-batch."""
    return (
        _with_output_label(rows, label)
        .writeStream.format("console")
        .option("truncate", False)
    )


def _with_output_label(rows: DataFrame, label: str | None) -> DataFrame:
    return rows if label is None else rows.select(lit(label).alias("output"), "*")
