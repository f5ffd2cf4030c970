"""Helpers for building small inputs and comparing results."""

import itertools
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.schemas import TABLE_SCHEMAS
from clickloom.sources.streams import ParquetFileSource, TextFileSource
from clickloom.sources.tables import table_path

# 2025-01-01 00:00:00 at UTC+8.
MIDNIGHT = 1735660800


def create_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def numbered(rows):
    """Prepend an increasing, non-consecutive ``seq`` value to each row."""
    return [(10 * position, *row) for position, row in enumerate(rows, start=1)]


def create_log_df(spark, table, rows):
    """Create a log DataFrame with the schema of ``table``, using the order of ``rows`` as the arrival order."""
    return create_df(spark, table, numbered(rows))


def to_multiset(result, *columns):
    """Return the rows of a DataFrame or list as a multiset."""
    rows = (
        result if isinstance(result, list) else result.select(*columns or "*").collect()
    )
    return Counter(map(tuple, rows))


def connect_database(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result, comparing doubles to nine significant digits."""
    with connect_database(data_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        columns = ", ".join(
            f"printf('%.8e', {name} * 1.0000000001234)" if dtype == "double" else name
            for name, dtype in result_df.dtypes
        )
        for left, right in itertools.permutations(("actual", "expected")):
            diff = connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            assert not diff.limit(5).fetchall(), f"only in {left}"


class InputDirectory:
    """A streaming source directory to which a test writes one file per input batch."""

    def __init__(self, folder: Path, table: str | None = None):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.source = (
            ParquetFileSource(str(folder))
            if table
            else TextFileSource(str(folder), numbered=True)
        )
        self._names = itertools.count()

    def deliver(self, rows):
        path = self.folder / f"{next(self._names):04d}"
        if self.table:
            pq.write_table(create_arrow_table(self.table, rows), path)
        else:
            path.write_text(
                "".join(",".join(map(str, row)) + "\n" for row in rows),
                encoding="utf-8",
            )


def split_and_run_batches(build_job, input_dir, rows, parts=3):
    """Split ``rows`` into consecutive batches and run the job on each in order."""
    return run_batches(
        build_job, input_dir, list(itertools.batched(rows, len(rows) // parts + 1))
    )


def run_batches(build_job, input_dir, batches):
    """Restart the job for each batch, finish it on the last one, and assert that its state store is empty."""
    for batch_index, rows in enumerate(batches[:-1]):
        input_dir.deliver(rows)
        build_job().catch_up(close_windows=batch_index == 0)
    input_dir.deliver(batches[-1])
    job = build_job()
    assert count_state_rows(job.finish()) == 0
    return job


def count_state_rows(queries):
    """Return the total number of state store rows across finished streaming queries."""
    operators = (
        operator
        for query in queries
        if query.lastProgress
        for operator in query.lastProgress.stateOperators
    )
    return sum(operator.numRowsTotal for operator in operators)


def remove_last_commit(job, query_name):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch was committed."""
    commits_dir = Path(job.progress_path(query_name)) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()
