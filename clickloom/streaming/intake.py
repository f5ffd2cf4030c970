"""The ingestion query of a streaming job. It reads and parses a source once, tracks the clock, and routes the rows.

Invalid rows go to the ``rejected`` output and late rows to ``late``. The rest are staged for the job's stateful
rules, which read them as a :class:`~clickloom.streaming.feeds.Feed`. Because the ingestion query keeps no state in
Spark, it can use any batch operator, including those that sort globally or split hot keys.

The *clock* is the maximum trusted event time so far. A timestamp is untrusted if it is before 1970, or more than
``MAX_CLOCK_SKEW`` after its file or message was stored. Such a row is still processed with that timestamp, but does
not close any window.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, when
from pyspark.sql.types import StructType

from clickloom.functions.predicates import is_true
from clickloom.functions.times import MAX_DURATION, MINUTE, as_column, is_safe_epoch
from clickloom.sinks import files
from clickloom.sinks.outputs import (
    append_parts,
    batch_path,
    create_empty_df,
    read_output,
)
from clickloom.sources.records import (
    LINEAGE_COLUMNS,
    RAW_TEXT_COLUMNS,
    RAW_ONLY_COLUMNS,
    filter_valid_records,
    parse_feed,
)
from clickloom.sources.schemas import LINE_SCHEMA
from clickloom.sources.streams import Source, create_file_stream_reader
from clickloom.streaming.feeds import Feed
from clickloom.streaming.job import StreamingJob, batch_work, get_or_create_json
from clickloom.workspace import cached

PASSED = "passed"
REJECTED = "rejected"
LATE = "late"

# How far a device's clock may run ahead of the clock of the system that stored its event.
MAX_CLOCK_SKEW = 5 * MINUTE

Transform = Callable[[DataFrame], DataFrame]


def foreach_source_batch(
    job: StreamingJob,
    name: str,
    source: Source,
    schema: str,
    handler: Callable[[DataFrame, int, dict], None],
) -> None:
    """Call ``handler(rows, batch_number, metadata)`` for each source batch. The rows also have ``received_s``.

    ``handler`` may store a few JSON values in ``metadata`` for later batches. After a restart, the last batches may
    be replayed with their original numbers and metadata.
    """
    metadata_paths = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        current_path, next_path = (
            job.progress_path(f"{name}_notes/{version}.json")
            for version in (batch_id, batch_id + 1)
        )
        metadata = get_or_create_json(
            job.spark,
            current_path,
            {"deliveries": 0, "batch_limit": source.batch_limit},
        )
        with batch_work(batch.sparkSession):
            for rows in source.deliveries(batch, schema, metadata):
                handler(rows, metadata["deliveries"], metadata)
                metadata["deliveries"] += 1
        if not files.exists(job.spark, next_path):
            get_or_create_json(
                job.spark, next_path, metadata | {"batch_limit": source.batch_limit}
            )
            metadata_paths.append(next_path)
        if len(metadata_paths) > 2:
            files.delete_temp_path(job.spark, metadata_paths.pop(0))

    job.add_intake(
        name, source.stream(job.spark, schema).writeStream.foreachBatch(process_batch)
    )


def route_source(
    job: StreamingJob,
    source: Source,
    schema: str,
    parse: Transform,
    route: Callable[[DataFrame, Column], DataFrame],
    outputs: Sequence[str] = (REJECTED, LATE),
    prefix: str = "",
    reads_once: bool = False,
) -> DataFrame:
    """Route each source batch with ``route(parse(rows), clock)``, and return the stream of passed rows.

    ``clock`` is the clock before the batch. Each resulting row has a ``route``, which is ``passed`` or one of the
    ``outputs``, and a ``tick``: the time it advances the clock to, if any. The parsed rows are cached unless
    ``reads_once`` indicates that ``route`` scans them only once. Jobs with several sources use ``prefix`` to
    namespace the query and its outputs.
    """
    name, staged_paths = f"{prefix}intake", []
    route_paths = {
        PASSED: job.progress_path(f"{name}_passed"),
        **{output: job.path(prefix + output) for output in outputs},
    }
    empty_parsed = parse(
        create_empty_df(job.spark, StructType.fromDDL(f"{schema}, received_s bigint"))
    )
    empty_routed = route(empty_parsed, lit(None).cast("long")).drop("route")
    output_columns = {
        output: names
        for output, names in _output_columns(empty_parsed).items()
        if output in outputs
    }

    def route_batch(rows: DataFrame, batch_number: int, metadata: dict) -> None:
        job.await_turn(name)
        while len(staged_paths) > 1:
            files.delete_temp_path(job.spark, staged_paths.pop(0))
        clock = lit(MAX_DURATION if job.has_ended() else metadata.get("clock")).cast(
            "long"
        )
        observation = Observation()
        with (nullcontext if reads_once else cached)(parse(rows)) as parsed:
            routed = route(parsed, clock)
            observed = routed.observe(
                observation, greatest(F.max("tick"), clock).alias("clock")
            )
            written_paths = append_parts(
                observed, "route", job.progress_path(name), batch_number, route_paths
            )
            for output in outputs:
                job.echo(
                    prefix + output,
                    routed.where(col("route") == output).select(
                        *output_columns[output]
                    ),
                )
        staged_paths.extend(
            {batch_path(route_paths[PASSED], batch_number)}.intersection(written_paths)
        )
        metadata["clock"] = observation.get["clock"]

    def read_distinct(output: str) -> DataFrame:
        """Read and deduplicate an output. Duplicates can only come from redelivered messages."""
        return read_output(
            job.spark,
            route_paths[output],
            empty_routed.select(*output_columns[output]).schema,
        ).distinct()

    foreach_source_batch(job, name, source, schema, route_batch)
    for output in outputs:
        job.offer(prefix + output, partial(read_distinct, output))
    files.make_directory(job.spark, route_paths[PASSED])
    empty_passed = (
        filter_valid_records(empty_routed)
        if REJECTED in outputs
        else empty_routed.drop("received_s")
    )
    # An already processed batch may be deleted while the downstream queries list the directory for new files.
    return (
        create_file_stream_reader(job.spark)
        .option("ignoreMissingFiles", True)
        .schema(empty_passed.schema)
        .parquet(route_paths[PASSED])
    )


def ingest_feed(
    job: StreamingJob,
    source: Source,
    schema: str,
    disorder: int,
    parse: Transform | None = None,
    seconds: Column | str = "epoch_s",
    wanted: Column | None = None,
    counts_until: Column | None = None,
    prefix: str = "",
) -> Feed:
    """Ingest the rows matching ``wanted`` as an event-time feed. Rows that do not match still advance the clock.

    A row is late if its ``seconds`` value is more than ``disorder`` behind the clock as of the previous source batch.
    Late rows are recorded, and are still passed downstream if the watermark has not reached their ``counts_until``.
    """
    event_time = as_column(seconds)

    def parse_and_validate(rows: DataFrame) -> DataFrame:
        reason = when(event_time.isNull(), "no_time").when(
            ~is_safe_epoch(event_time), "bad_clock"
        )
        if parse:
            rows = parse(rows)
            reason = coalesce("reason", reason)
        return rows.withColumn("reason", reason)

    def route_records(records: DataFrame, clock: Column) -> DataFrame:
        is_valid = col("reason").isNull()
        is_wanted = lit(True) if wanted is None else is_true(wanted)
        is_late = is_true(event_time < clock - disorder)
        within_allowed_lateness = (
            lit(False)
            if counts_until is None
            else is_true(counts_until > clock - disorder)
        )
        routes = when(~is_valid, lit([REJECTED])).when(
            is_wanted & is_late, lit([LATE, PASSED])
        )
        return records.withColumns(
            {
                **{
                    name: when(~is_valid, col(name))
                    for name in RAW_TEXT_COLUMNS
                    if name in records.columns
                },
                "is_event": is_wanted & (~is_late | within_allowed_lateness),
                "tick": when(is_valid, trusted_event_time(event_time)),
            }
        ).withColumn("route", explode(routes.otherwise(lit([PASSED]))))

    return Feed.of(
        job,
        route_source(
            job,
            source,
            schema,
            parse_and_validate,
            route_records,
            prefix=prefix,
            reads_once=True,
        ),
        disorder,
    )


def ingest_csv_feed(
    job: StreamingJob, source: Source, feed: str, disorder: int, **options: Column
) -> Feed:
    """Parse and ingest one of the CSV feeds with :func:`ingest_feed`."""
    return ingest_feed(
        job, source, LINE_SCHEMA, disorder, partial(parse_feed, feed=feed), **options
    )


def trusted_event_time(seconds: Column) -> Column:
    """Return the event time if it is trusted to advance the clock, otherwise null."""
    return when(seconds.between(0, col("received_s") + MAX_CLOCK_SKEW), seconds)


def union_routes(rows_by_route: Mapping[str, DataFrame]) -> DataFrame:
    """Label each DataFrame with its ``route`` and union them for :func:`route_source`, allowing missing columns."""
    labelled = (
        rows.withColumn("route", lit(name)) for name, rows in rows_by_route.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _output_columns(records: DataFrame) -> dict[str, list[str]]:
    """Return each output's columns. Rejected rows keep their raw text, if any; other rows keep their typed fields."""
    fields = [name for name in records.columns if name not in RAW_ONLY_COLUMNS]
    lineage_columns = [name for name in LINEAGE_COLUMNS if name in records.columns]
    return {
        REJECTED: (
            lineage_columns
            if set(lineage_columns) & set(RAW_TEXT_COLUMNS)
            else [*fields, "reason"]
        ),
        LATE: fields,
    }
