"""Replay archived logs through a streaming job to test a rule or backfill the job's outputs."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, from_json, lit

from clickloom.functions.times import as_column
from clickloom.operators.skew import compute_range_boundaries, with_bucket_index
from clickloom.sinks import files
from clickloom.sources.streams import ParquetFileSource, Source, TextFileSource
from clickloom.streaming.job import StreamingJob, get_or_create_state_layout
from clickloom.workspace import new_temp_path, run_concurrently, get_shuffle_partitions

# Batch sizing. Boundaries are estimated from a sample, but every archived row belongs to exactly one batch.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
SAMPLES_PER_BATCH = 200
MAX_BATCHES = 10_000


@dataclass(frozen=True)
class Archive:
    """Archived ``rows`` to replay in ascending order of ``position``.

    Ordering by event time produces no late rows; ordering by ``seq`` reproduces the original arrival order. Set
    ``as_text`` for a raw feed to replay only ``seq`` and ``line``, in the numbered file format that collectors write.
    """

    rows: DataFrame
    position: Column | str
    as_text: bool = False

    def source(self, directory: str) -> Source:
        """Return a source that reads each set of files published to ``directory`` as one micro-batch."""
        if self.as_text:
            return TextFileSource(directory, numbered=True, batch_limit=None)
        return ParquetFileSource(directory, batch_limit=None)

    def split(self, boundaries: list[int], directory: str) -> None:
        """Range-partition the rows at ``boundaries`` and write them to ``batch=<n>`` partitions in ``directory``."""
        sorted_boundaries = from_json(lit(json.dumps(boundaries)), "array<long>")
        batched_df = with_bucket_index(
            self.rows,
            "batch",
            as_column(self.position),
            sorted_boundaries,
            len(boundaries),
        )
        batched_df = batched_df.fillna(0, ["batch"])
        if self.as_text:
            batched_df = batched_df.select(concat_ws(",", "seq", "line"), "batch")
        writer = batched_df.hint("rebalance", "batch").write.partitionBy("batch")
        writer.format("text" if self.as_text else "parquet").save(directory)


def replay(
    build_job: Callable[..., StreamingJob],
    *archives: Archive,
    output: str | None = None,
    batches: int = 2,
    **rules,
) -> StreamingJob:
    """Replay the archives through ``build_job(spark, *sources, output, **rules)`` and return the finished job.

    ``batches`` is the minimum number of batches; large inputs get more. The job stops and resumes from its
    checkpoints between batches, as a scheduled job would.
    """
    spark = archives[0].rows.sparkSession
    if output and files.list_names(spark, output):
        raise FileExistsError(
            f"{output} is not empty; a replay would add its rows a second time"
        )
    temp_dir = new_temp_path(spark, "replay")
    output = output or f"{temp_dir}/output"
    archives_by_dir = {
        f"{temp_dir}/input-{index}": archive for index, archive in enumerate(archives)
    }

    # State partitions add overhead to every batch and are never coalesced, so use fewer for small archives.
    row_count = reduce(
        DataFrame.union, (archive.rows.select(lit(1)) for archive in archives)
    ).count()
    num_partitions = min(
        get_shuffle_partitions(spark), 2 + row_count // MIN_ROWS_PER_TASK
    )
    get_or_create_state_layout(spark, output, num_partitions)
    batches = min(
        max(batches, math.ceil(row_count / (num_partitions * MAX_ROWS_PER_TASK))),
        MAX_BATCHES,
    )
    boundaries = _compute_batch_boundaries(archives, row_count, batches)

    def prepare_source(input_dir: str) -> Source:
        archives_by_dir[input_dir].split(boundaries, f"{input_dir}/pending")
        files.make_directory(spark, f"{input_dir}/delivered")
        return archives_by_dir[input_dir].source(f"{input_dir}/delivered")

    def publish_batch(batch_index: int) -> None:
        for input_dir in archives_by_dir:
            if files.exists(spark, f"{input_dir}/pending/batch={batch_index}"):
                files.publish(
                    spark,
                    f"{input_dir}/pending/batch={batch_index}",
                    f"{input_dir}/delivered/{batch_index}",
                )

    job = build_job(
        spark,
        *run_concurrently(spark, prepare_source, archives_by_dir),
        output,
        **rules,
    )
    job.skip_state_counts()
    for batch_index in range(len(boundaries)):
        publish_batch(batch_index)
        job.catch_up(close_windows=False)
    publish_batch(len(boundaries))
    job.finish()
    for input_dir in archives_by_dir:
        files.delete_temp_path(spark, input_dir)
    return job


def _compute_batch_boundaries(
    archives: tuple[Archive, ...], row_count: int, num_batches: int
) -> list[int]:
    fraction = min(1.0, SAMPLES_PER_BATCH * num_batches / max(row_count, 1))
    samples = (
        archive.rows.sample(fraction, seed=0).select(archive.position).toDF("position")
        for archive in archives
    )
    return compute_range_boundaries(
        reduce(DataFrame.union, samples), "position", num_batches
    )
