"""Temporary directories on shared storage, so that intermediate results survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickloom.sinks import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# A task can sort or group this many narrow rows in a few hundred megabytes of memory.
ROWS_IN_MEMORY = 3_000_000

_TEMPORARY_TABLES: ContextVar[list[str]] = ContextVar("temporary_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, truncating the lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size
    statistics.
    """
    path = new_temp_path(rows.sparkSession, prefix)
    _TEMPORARY_TABLES.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in this block. Write any results before exiting."""
    paths: list[str] = []
    token = _TEMPORARY_TABLES.set(paths)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        for path in paths:
            files.delete_temp_path(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Streaming queries started in the block keep their own copy of it."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_num_tasks(spark: SparkSession, row_count: float) -> int:
    """Return the number of shuffle partitions, increased if needed so that each task's rows fit in memory."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_IN_MEMORY))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
