"""Deduplicate a stream, regardless of how far apart the duplicates arrive."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from clickloom.functions.predicates import is_true
from clickloom.functions.times import day_of
from clickloom.sinks.outputs import read_output
from clickloom.sources.streams import Source
from clickloom.streaming.feeds import END_OF_INPUT, Feed
from clickloom.streaming.intake import PASSED, trusted_event_time, route_source
from clickloom.streaming.job import StreamingJob
from clickloom.workspace import cached

# Broadcast key hashes for up to this many late rows, to avoid shuffling the day partitions they are looked up in.
MAX_BROADCAST_HASHES = 1_000_000


def deduplicate_stream(
    job: StreamingJob,
    name: str,
    source: Source,
    schema: str,
    key_columns: Sequence[str],
    seconds: Column,
    state_retention: int,
    handler: Callable[[DataFrame, bool, int], None] | None = None,
) -> None:
    """Append each distinct value of ``key_columns`` to the output ``name`` once, partitioned by day.

    Rows with null ``seconds`` are ignored, and duplicates must have equal ``seconds``. The state store holds rows
    within ``state_retention`` seconds of the clock, and older rows are looked up in their stored day partition.
    The retention therefore trades state size against lookups without affecting the result.
    ``handler(rows, input_ended, batch_id)`` receives the first occurrences with all their columns.
    """

    def route_rows(rows: DataFrame, clock: Column) -> DataFrame:
        control_columns = {
            "is_old": is_true(seconds < clock - state_retention),
            "is_event": lit(True),
            "tick": trusted_event_time(seconds),
        }
        return rows.withColumns(control_columns).withColumn("route", lit(PASSED))

    passed_rows = route_source(
        job,
        source,
        schema,
        lambda rows: rows.where(seconds.isNotNull()),
        route_rows,
        (),
        reads_once=True,
    )
    feed = Feed.of(job, passed_rows, state_retention)
    is_old = col("is_old")
    day = day_of(seconds)
    recent_rows = feed.on_window_clock(
        drop_local_duplicates(feed.events.where(~is_old)), seconds
    )
    recent_rows = recent_rows.dropDuplicates([*key_columns, "event_time"]).select(
        *feed.events.columns
    )
    key_schema = ", ".join(map(" ".join, recent_rows.select(*key_columns).dtypes))

    def read_existing_keys(batch_id: int, days: list[str]) -> DataFrame:
        stored_rows = read_output(
            job.spark, job.path(name), f"{key_schema}, day string, batch bigint"
        )
        return stored_rows.where(
            coalesce("day", lit("")).isin(days) & (col("batch") < batch_id)
        ).select(*key_columns)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        old_day = when(is_old, coalesce(day.cast("string"), lit("")))
        days, old_count, last_tick = batch.agg(
            collect_set(old_day), count(old_day), F.max("tick")
        ).first()
        new_rows, old_rows = (
            batch.where(condition).drop("is_old", "is_event", "tick")
            for condition in (~is_old, is_old)
        )
        if old_count:
            new_rows = new_rows.union(
                _filter_new_records(
                    old_rows,
                    old_count,
                    read_existing_keys(batch_id, days).union(
                        new_rows.select(*key_columns)
                    ),
                )
            )
        with (cached if handler else nullcontext)(new_rows) as deduplicated:
            job.append_parts(
                name,
                deduplicated.select(*key_columns, day.alias("day")),
                "day",
                batch_id,
            )
            if handler:
                handler(deduplicated, last_tick == END_OF_INPUT, batch_id)

    passthrough_rows = feed.rows.where(is_old | ~col("is_event"))
    job.each_batch(
        name,
        passthrough_rows.unionByName(recent_rows, allowMissingColumns=True),
        write_batch,
    )
    job.declare(name, key_schema)


def _filter_new_records(
    rows: DataFrame, row_count: int, existing_keys: DataFrame
) -> DataFrame:
    """Return one row for each key that is not in ``existing_keys``. The comparison is null-safe."""
    key_struct = struct(*existing_keys.columns)
    key_hash = xxhash64(*existing_keys.columns)
    if row_count <= MAX_BROADCAST_HASHES:
        existing_keys = existing_keys.join(
            broadcast(rows.select(key_hash.alias("sought"))),
            key_hash == col("sought"),
            "left_semi",
        )
    existing_structs = existing_keys.select(key_struct.alias("known"))
    return rows.dropDuplicates(existing_keys.columns).join(
        existing_structs, key_struct == col("known"), "left_anti"
    )


def drop_local_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch. Otherwise Spark would shuffle every copy of a row to one state partition."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
