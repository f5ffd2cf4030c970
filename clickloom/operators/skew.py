"""Data skew handling: detect hot keys and distribute their rows across tasks.

Hot keys are detected from a sample of bounded size. The sample only affects partitioning and never changes
the results.
"""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from clickloom.workspace import get_shuffle_partitions

SINGLE_TASK_ROWS_CONF = "spark.clickloom.oneTaskRows"
DEFAULT_ONE_TASK_ROWS = 200_000

# A sample has SAMPLES_PER_BUCKET rows per bucket, so at most about 400,000 rows regardless of the input size.
BUCKETS_PER_TASK = 4
MAX_BUCKETS = 20_000
SAMPLES_PER_BUCKET = 20

SALT_COLUMN = "_salt"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a long. At worst, a collision causes a key to be split unnecessarily."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> list[int]:
    """Return the hashes of the keys whose row count exceeds a quarter of the average rows per task."""
    sample_df = _sample_rows(df, keys, row_count)
    if sample_df is None:
        return []
    key_counts = Counter(row[0] for row in sample_df.select(key_hash(keys)).collect())
    return [key for key, count in key_counts.items() if count >= SAMPLES_PER_BUCKET]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, salting hot keys to spread them across all tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` from :func:`find_hot_keys` when
    the same DataFrame is joined repeatedly. Pass ``tasks`` to set the partition count when the join fans out, as
    Spark would otherwise size the partitions by the small input.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if hot:
        df = with_salt(df, keys, hot)
        lookup_df = replicate_per_salt(lookup_df, keys, hot)
        keys = [*keys, SALT_COLUMN]
    return (
        (df.repartition(tasks, *keys) if tasks else df)
        .join(lookup_df, list(keys), how)
        .drop(SALT_COLUMN)
    )


def with_salt(df: DataFrame, keys: Sequence[str], hot: list[int]) -> DataFrame:
    """Add ``SALT_COLUMN``, which distributes the rows of each ``hot`` key across all tasks."""
    # The salt must be deterministic across task retries. Skip floating-point columns, whose sums can vary in the last bit.
    deterministic_cols = (
        name for name, dtype in df.dtypes if dtype not in ("float", "double")
    )
    return df.withColumn(
        SALT_COLUMN, pmod(F.hash(*deterministic_cols), _salt_count(df, keys, hot))
    )


def replicate_per_salt(
    lookup_df: DataFrame, keys: Sequence[str], hot: list[int]
) -> DataFrame:
    """Replicate each row once per ``SALT_COLUMN`` value that :func:`with_salt` can assign to its key."""
    return lookup_df.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), _salt_count(lookup_df, keys, hot) - 1))
    )


def bucketize_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Split each hot key's rows by ``order`` into contiguous range buckets of roughly equal size.

    Adds the key's hash as ``_hot_key`` and a bucket index ``_piece`` that increases with ``order`` and is never shared
    between keys. Both are null for keys that are not split. Returns None if no key is hot. Boundaries come from
    sampled rows rather than fixed time intervals, so even a spike within a single second is split.
    """
    sample_df = _sample_rows(df, keys)
    if sample_df is None:
        return None
    sample_df = sample_df.select(key_hash(keys).alias("_hot_key"), *order)
    boundaries = set()
    for key, key_samples in groupby(
        sorted(map(tuple, sample_df.collect())), key=itemgetter(0)
    ):
        for sort_key in list(key_samples)[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]:
            # A boundary without order values sorts before all rows of its key, so it starts the key's first bucket.
            boundaries |= {(key,), sort_key}
    if not boundaries:
        return None
    hot = {boundary[0] for boundary in boundaries}
    boundaries_json = json.dumps(
        [dict(zip(sample_df.columns, boundary)) for boundary in sorted(boundaries)]
    )
    sorted_boundaries = from_json(lit(boundaries_json), ArrayType(sample_df.schema))

    df = df.withColumn("_hot_key", when(key_hash(keys).isin(hot), key_hash(keys)))
    sort_key = when(col("_hot_key").isNotNull(), struct("_hot_key", *order))
    return with_bucket_index(df, "_piece", sort_key, sorted_boundaries, len(boundaries))


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    sort_key: Column,
    sorted_boundaries: Column,
    boundary_count: int,
) -> DataFrame:
    """Add the number of boundaries at or before ``sort_key``, using a bitwise binary search. Null if ``sort_key`` is null."""
    bucket_index = col(output_col)
    df = df.withColumn("_place", sort_key).withColumn(
        output_col, when(col("_place").isNotNull(), 0)
    )
    for bit in (1 << shift for shift in reversed(range(boundary_count.bit_length()))):
        is_past_boundary = get(
            sorted_boundaries, bucket_index.bitwiseOR(bit - 1)
        ) <= col("_place")
        df = df.withColumn(
            output_col,
            when(is_past_boundary, bucket_index.bitwiseOR(bit)).otherwise(bucket_index),
        )
    return df.drop("_place")


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return the ascending boundaries that split an integer column into ``num_ranges`` ranges of similar row count."""
    if num_ranges == 1:
        return []
    quantiles = percentile_approx(
        column, [i / num_ranges for i in range(1, num_ranges)], accuracy=20 * num_ranges
    )
    return sorted(set(df.agg(quantiles).first()[0] or []))


def get_single_task_rows(spark: SparkSession) -> int:
    """Return the row count up to which processing in a single task is faster than distributing the work."""
    return int(spark.conf.get(SINGLE_TASK_ROWS_CONF, str(DEFAULT_ONE_TASK_ROWS)))


def _salt_count(df: DataFrame, keys: Sequence[str], hot: list[int]) -> Column:
    return when(
        key_hash(keys).isin(hot), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)


def _sample_rows(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_BUCKET`` rows per bucket. Return None if the input is empty, or keyed and fits one task."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if row_count <= (get_single_task_rows(spark) if keys else 0):
        return None
    min_bucket_size = 1 + get_single_task_rows(spark) // 20
    num_buckets = min(
        BUCKETS_PER_TASK * get_shuffle_partitions(spark),
        4 + row_count // min_bucket_size,
        MAX_BUCKETS,
    )
    return df.sample(min(1.0, num_buckets * SAMPLES_PER_BUCKET / row_count), seed=0)
