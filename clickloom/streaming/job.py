"""A streaming job that manages its queries and stores their outputs and checkpoints under one directory."""

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickloom.sinks import files
from clickloom.sinks.outputs import (
    append_batch,
    append_parts,
    console_writer,
    print_rows,
    read_output,
)
from clickloom.workspace import (
    cached,
    run_concurrently,
    session_settings,
    get_shuffle_partitions,
    temporary_tables,
)

PROGRESS_DIR = "_progress"
SHARDS_PER_PARTITION = 4

# Defaults for settings the session does not define: keep state off-heap, checkpoint it incrementally, and merge
# session windows before the shuffle so that a hot key (such as a crawler) does not send all its events to one task.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "32",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Queries copy their config from the shared session, so jobs in different threads must start one at a time.
_START_LOCK = threading.Lock()


class StreamingJob:
    """Registers and runs a job's streaming queries: ingestion queries first, then the downstream rule queries.

    Each output is written to ``<output>/<name>``, and checkpoints are stored in ``<output>/_progress``. A job
    recreated on the same directory resumes from those checkpoints. Its ``rules`` must be unchanged, because the
    checkpointed state depends on them.
    """

    def __init__(self, spark: SparkSession, output: str, **rules):
        self.spark = spark
        self.output = str(output).rstrip("/")
        self.end_signal = self.progress_path("end_of_input")
        self._partitions, self.shards = get_or_create_state_layout(
            spark, self.output, get_shuffle_partitions(spark)
        )
        self._intakes: list[DataStreamWriter] = []
        self._writers: list[DataStreamWriter] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._appended: dict[str, DataFrame] = {}
        self._settings = dict(STREAMING_CONF)
        self._prints = False
        self._following: list[StreamingQuery] = []
        self._delivering: set[str] = set()
        self._turn = threading.Lock()

        rules = json.loads(json.dumps(rules, default=asdict))
        stored_rules = get_or_create_json(
            spark, self.progress_path("rules.json"), rules
        )
        if stored_rules != rules:
            raise ValueError(
                f"{self.output} was started with other rules: {stored_rules}"
            )
        files.make_directory(spark, self.end_signal)

    def path(self, name: str) -> str:
        """Return the directory of the output ``name``."""
        return f"{self.output}/{name}"

    def progress_path(self, name: str) -> str:
        """Return the path for a checkpoint or other data that the job needs to resume."""
        return f"{self.output}/{PROGRESS_DIR}/{name}"

    def add_intake(self, name: str, writer: DataStreamWriter) -> None:
        """Register an ingestion query that reads one of the job's sources."""
        self._intakes.append(
            writer.option("checkpointLocation", self.progress_path(name))
        )

    def await_turn(self, query_name: str) -> None:
        """Apply backpressure: block an ingestion query until the rule queries have processed its previous batch."""
        with self._turn:
            if query_name in self._delivering:
                for query in self._following:
                    query.processAllAvailable()
                if not self._following:
                    self._apply_rules(close_windows=False)
            self._delivering.add(query_name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream to the Parquet output ``name`` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        self._add(name, writer.partitionBy(*partition_by) if partition_by else writer)
        self._appended[name] = df
        self.declare(name, df.schema)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``handler`` on each non-empty micro-batch. It must be idempotent, as a batch ID can be retried."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if batch_df.count():
                    with batch_work(batch_df.sparkSession):
                        handler(batch_df, batch_id)

        self._add(name, df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append ``df`` to the Parquet output ``name`` from a batch handler and return the stored rows."""
        stored_df = append_batch(df, self.path(name), batch_id)
        self.echo(name, stored_df)
        return stored_df

    def append_parts(
        self, name: str, df: DataFrame, partition_col: str, batch_id: int
    ) -> None:
        """Like :meth:`append_batch`, for an output partitioned by ``partition_col``."""
        append_parts(df, partition_col, self.path(name), batch_id)
        self.echo(name, df)

    def print_outputs(self) -> None:
        """Also print the first rows of each batch appended to an output. This can double the job's work."""
        self._prints = True
        for name, df in self._appended.items():
            self._add(f"{name}_printed", console_writer(df, label=name))

    def skip_state_counts(self) -> None:
        """Omit the total state row count from progress reports, unless the session explicitly enables it.

        Tracking the count costs an extra lookup for every row added to or removed from the state store.
        """
        self._settings[TRACK_STATE_ROWS_CONF] = "false"

    def echo(self, name: str, df: DataFrame) -> None:
        """Print rows written to the output ``name``, if printing is enabled."""
        if self._prints:
            print_rows(df, label=name)

    def declare(self, name: str, schema: StructType | str) -> None:
        """Register the Parquet output ``name`` for :meth:`read`."""
        self.offer(name, lambda: read_output(self.spark, self.path(name), schema))

    def offer(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register a custom reader for :meth:`read`."""
        self._readers[name] = reader

    def read(self, name: str) -> DataFrame:
        """Return the current contents of the output ``name``."""
        return self._readers[name]()

    def start(self, interval: str = "0 seconds") -> list[StreamingQuery]:
        """Start processing input as it arrives, and return the running queries."""
        self._following = self._start(
            self._writers, {"processingTime": "1 second"}, close_windows=True
        )
        return (
            self._start(
                self._intakes, {"processingTime": interval}, close_windows=False
            )
            + self._following
        )

    def catch_up(self, close_windows: bool = True) -> list[StreamingQuery]:
        """Process all available input, then stop. Return the queries so that callers can inspect their progress.

        If ``close_windows`` is false, results finalized by the last batch are not written until the next run.
        """
        return self._take_in() + self._apply_rules(close_windows)

    def finish(self) -> list[StreamingQuery]:
        """Process the remaining input and signal end of input, closing all windows and firing all timeouts."""
        ingestion_queries = self._take_in()
        if not self.has_ended():
            files.write_text(self.spark, f"{self.end_signal}/signal", "end of input\n")
        return ingestion_queries + self._apply_rules(close_windows=True)

    def has_ended(self) -> bool:
        """Return whether end of input has been signaled. Any data that arrives afterwards is late."""
        return bool(files.list_names(self.spark, self.end_signal))

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        self._writers.append(
            writer.option("checkpointLocation", self.progress_path(name))
        )

    def _take_in(self) -> list[StreamingQuery]:
        self._following = []
        return self._run(self._intakes, close_windows=False)

    def _apply_rules(self, close_windows: bool) -> list[StreamingQuery]:
        queries = self._run(self._writers, close_windows)
        self._delivering.clear()
        return queries

    def _run(
        self, writers: Sequence[DataStreamWriter], close_windows: bool
    ) -> list[StreamingQuery]:
        queries = self._start(writers, {"availableNow": True}, close_windows)
        await_queries(queries)
        return queries

    def _start(
        self, writers: Sequence[DataStreamWriter], trigger: dict, close_windows: bool
    ) -> list[StreamingQuery]:
        with _START_LOCK:
            settings = {
                key: self.spark.conf.get(key, value)
                for key, value in self._settings.items()
            }
            settings["spark.sql.shuffle.partitions"] = str(self._partitions)
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
                close_windows
            ).lower()
            settings["spark.sql.streaming.multipleWatermarkPolicy"] = "min"
            with session_settings(self.spark, settings):
                return run_concurrently(
                    self.spark,
                    lambda writer: writer.trigger(**trigger).start(),
                    writers,
                )


@contextmanager
def batch_work(spark: SparkSession) -> Iterator[None]:
    """Enable adaptive query execution (disabled by streaming) for one batch, and delete temporary tables on exit."""
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "true"}
    ), temporary_tables(spark):
        yield


def get_or_create_state_layout(
    spark: SparkSession, output: str, num_partitions: int
) -> tuple[int, int]:
    """Return the state partition and shard counts of the job at ``output``. The first call persists them."""
    default_layout = {
        "partitions": num_partitions,
        "shards": SHARDS_PER_PARTITION * num_partitions,
    }
    layout = get_or_create_json(
        spark, f"{output}/{PROGRESS_DIR}/layout.json", default_layout
    )
    return layout["partitions"], layout["shards"]


def get_or_create_json(spark: SparkSession, path: str, default: dict) -> dict:
    """Return the JSON stored at ``path``, first writing ``default`` if the file does not exist."""
    if not files.exists(spark, path):
        files.write_text(spark, path, json.dumps(default))
    return json.loads(files.read_text(spark, path))


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
