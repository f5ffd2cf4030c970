"""Sources for streaming jobs: a directory of text files, a directory of Parquet files or a Kafka topic.

A source's ``stream`` is read in micro-batches, and ``deliveries`` converts each micro-batch into source batches with
the job's schema. Their rows also have ``received_s``, the epoch second at which the file or message was stored.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    map_from_arrays,
    pandas_udf,
    substr,
    substring_index,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from clickloom.sources.schemas import LINE_SCHEMA, parse_column_types

# Without a limit, a job would process an entire backlog in one batch.
FILES_PER_BATCH = 1000
MESSAGES_PER_BATCH = 50_000_000

# A line's ``seq`` combines its file index and position in the file, or its Kafka offset and partition.
SEQ_RANGE_PER_FILE = 2**36
PARTITIONS_PER_TOPIC = 2**16

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class ParquetFileSource:
    """A directory of incoming Parquet files. ``batch_limit`` is the maximum number of files per batch."""

    path: str
    batch_limit: int | None = FILES_PER_BATCH

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the columns of ``schema`` as a stream."""
        return _with_file_time(
            create_file_stream_reader(spark, self.batch_limit)
            .schema(schema)
            .parquet(str(self.path))
        )

    def deliveries(
        self, batch: DataFrame, schema: str, metadata: dict
    ) -> Iterator[DataFrame]:
        """Yield the micro-batch unchanged."""
        yield batch


@dataclass(frozen=True)
class TextFileSource:
    """A directory of incoming headerless CSV or log files. ``batch_limit`` is the maximum files per source batch.

    Files are ordered by modification time and then by path. If ``numbered`` is set, the collector has prefixed each
    line with its sequence number and a comma, and that number becomes ``seq``. Otherwise ``seq`` is unique and
    increases monotonically across lines and files, regardless of the limit.
    """

    path: str
    numbered: bool = False
    batch_limit: int | None = FILES_PER_BATCH

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream a listing of new files. Spark's own limit would break modification-time ties arbitrarily."""
        _require_columns(parse_column_types(LINE_SCHEMA), schema, self)
        listing = (
            create_file_stream_reader(spark)
            .format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(str(self.path))
        )
        return listing.select(
            unix_micros("modificationTime"), "path", "_metadata.file_path", "length"
        )

    def deliveries(
        self, batch: DataFrame, schema: str, metadata: dict
    ) -> Iterator[DataFrame]:
        """Read the listed files in order. ``metadata`` holds the file count and limit, which a replay must reuse."""
        indexed_files = list(
            enumerate(sorted(batch.collect()), start=metadata.get("files", 0))
        )
        metadata["files"] = metadata.get("files", 0) + len(indexed_files)
        for chunk in batched(
            indexed_files, metadata["batch_limit"] or len(indexed_files) + 1
        ):
            yield self._lines(batch.sparkSession, dict(chunk)).select(
                *parse_column_types(schema), "received_s"
            )

    def _lines(
        self, spark: SparkSession, files_by_index: Mapping[int, Row]
    ) -> DataFrame:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
            for file in files_by_index.values()
        ]
        text_df = spark.read.text(
            escaped_paths, lineSep="\n" if self.numbered else None
        )
        if self.numbered:
            seq_prefix = substring_index("value", ",", 1)
            seq = seq_prefix.try_cast("long")
            line = when(seq.isNull(), col("value")).otherwise(
                substr("value", length(seq_prefix) + 2)
            )
        else:
            if oversized_paths := [
                file.path
                for file in files_by_index.values()
                if file.length >= SEQ_RANGE_PER_FILE
            ]:
                raise ValueError(
                    f"lines cannot be numbered in files of {SEQ_RANGE_PER_FILE} bytes or more: {oversized_paths}"
                )
            index_by_path = map_from_arrays(
                lit([file.file_path for file in files_by_index.values()]),
                lit(list(files_by_index)),
            )
            # A split's byte offset exceeds the number of preceding lines, so ``seq`` increases throughout the file.
            split_start = index_by_path[
                col("_metadata.file_path")
            ] * SEQ_RANGE_PER_FILE + col("_metadata.file_block_start")
            seq = split_start + pandas_udf(
                _number_split_lines, "long"
            ).asNondeterministic()(split_start)
            line = col("value")
        return _with_file_time(
            text_df.select(seq.alias("seq"), "_metadata.file_name", line.alias("line"))
        )


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic, read through Spark's Kafka connector. ``batch_limit`` is the maximum messages per batch.

    ``consumer`` holds Kafka consumer properties, such as ``group.id`` or ``security.protocol``.
    """

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    batch_limit: int | None = MESSAGES_PER_BATCH
    consumer: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream the columns in ``schema``, which must be a subset of those returned by :func:`from_kafka`."""
        consumer_config = {"bootstrap.servers": self.servers, **self.consumer}
        options = {f"kafka.{name}": value for name, value in consumer_config.items()}
        options |= {"subscribe": self.topic, "startingOffsets": self.starting_offsets}
        options |= (
            {"maxOffsetsPerTrigger": self.batch_limit} if self.batch_limit else {}
        )
        records = from_kafka(spark.readStream.format("kafka").options(**options).load())
        _require_columns(records.columns, schema, self)
        return records.select(*parse_column_types(schema), "received_s")

    def deliveries(
        self, batch: DataFrame, schema: str, metadata: dict
    ) -> Iterator[DataFrame]:
        """Yield the micro-batch unchanged."""
        yield batch


Source = ParquetFileSource | TextFileSource | KafkaSource


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the columns of both the topic message schema and the line schema.

    ``seq`` is unique and increases with the offset, so it orders a key's events if the topic is partitioned by it.
    """
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        col("timestamp").alias("broker_time"),
        col("value").alias("msg_value"),
        (col("offset") * PARTITIONS_PER_TOPIC + col("partition")).alias("seq"),
        concat_ws("-", "topic", "partition").alias("file_name"),
        coalesce(col("value").cast("string"), lit("")).alias("line"),
        unix_seconds("timestamp").alias("received_s"),
    )


def create_file_stream_reader(
    spark: SparkSession, batch_limit: int | None = None
) -> DataStreamReader:
    """Create a stream reader that recursively reads every file under a directory."""
    # By default Spark ignores files a week older than the newest, which would skip a late backfill.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", batch_limit) if batch_limit else reader


def _with_file_time(df: DataFrame) -> DataFrame:
    return df.withColumn("received_s", unix_seconds("_metadata.file_modification_time"))


def _require_columns(
    available_columns: Sequence[str], schema: str, source: Source
) -> None:
    if missing_columns := [
        name for name in parse_column_types(schema) if name not in available_columns
    ]:
        raise ValueError(
            f"this job needs the columns {missing_columns}, which {source} does not have"
        )


def _number_split_lines(splits: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Assign zero-based line numbers within each file split, in the order the task reads them."""
    line_counts = pd.Series(dtype="int64")
    for split_ids in splits:
        yield split_ids.groupby(split_ids).cumcount() + line_counts.reindex(
            split_ids, fill_value=0
        ).to_numpy()
        line_counts = line_counts.add(split_ids.value_counts(), fill_value=0).astype(
            "int64"
        )
