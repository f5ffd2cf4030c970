"""Helpers for running vectorized Arrow and NumPy code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickloom.llm.ragged import mark_run_starts, lengths_to_offsets

# Vectorized code allocates several temporaries per input byte. This slice size keeps them small enough for the CPU cache.
SLICE_SIZE = 1 << 20

# Spark defaults to 64 MB per batch, and the JVM and the Python worker each hold several copies per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

MAX_TASKS = 50_000


def column_named(name: str) -> Column:
    """Return a top-level column by name, escaping any special characters."""
    return col("`{}`".format(name.replace("`", "``")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last element, is less than ``limit``."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that a string or list column holds about ``size`` bytes or elements per batch."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(lengths.fill_null(0).to_numpy(), size)
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a small memory footprint.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused across tasks, and would otherwise retain one stage's peak memory in all later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def add_computed_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to ``column``, without a shuffle.

    The columns in ``keep`` (by default all) pass through, unless a new column of the same name replaces them.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_columns = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    input_columns = (
        passthrough_columns
        if column in passthrough_columns
        else [*passthrough_columns, column]
    )
    input_df = df.select(
        *(
            column_named(name).alias(f"_{index}")
            for index, name in enumerate(input_columns)
        )
    )
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough_columns)] + added_schema.fields
    )
    column_index = input_columns.index(column)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column_index, slice_size):
            computed = (
                result if isinstance(result, pa.Array) else pa.array(result)
                for result in func(batch.column(column_index))
            )
            new_arrays = [
                values.cast(arrow_type)
                for values, arrow_type in zip(computed, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                batch.columns[: len(passthrough_columns)] + new_arrays,
                names=output_schema.names,
            )

    return map_batches(input_df, append_columns, output_schema).toDF(
        *passthrough_columns, *added_schema.names
    )


def filter_by_predicate(
    df: DataFrame, column: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``column`` satisfies ``predicate``, with all columns unchanged."""
    mask_column = unique_column_name(df, "accepted")
    return (
        add_computed_columns(
            df, column, lambda values: [predicate(values)], f"{mask_column} boolean"
        )
        .where(mask_column)
        .drop(mask_column)
    )


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], num_groups: int
) -> GroupedData:
    """Group by ``keys``, repartitioning so that most of the ``num_groups`` groups get their own task.

    Spark would otherwise coalesce small partitions by byte size, a poor cost estimate for compute-heavy groups.
    """
    return df.repartition(min(2 * num_groups + 1, MAX_TASKS), *keys).groupBy(*keys)


def map_sorted_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle by an integer ``key`` and apply ``func`` to sorted batches, each holding any number of complete groups.

    This avoids one Python call per group when there are millions of small groups. The caller must bound the group size.
    """

    def process_complete_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            keys = batch.column(key).to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from func(
                    pa.concat_batches([*buffered_batches, batch[:last_group_start]])
                )
                buffered_batches = []
            buffered_batches.append(batch[last_group_start:])
        if buffered_batches:
            yield from func(pa.concat_batches(buffered_batches))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        process_complete_groups,
        schema,
    )
