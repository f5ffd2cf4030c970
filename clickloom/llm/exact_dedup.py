"""Exact deduplication with separate handling of heavy hitters to avoid skew.

A few texts, such as error pages, can make up much of a crawl, and shuffling by text would send all their copies to
one task. Misra-Gries summaries identify candidate digests, and an exact count verifies them and selects the id to
keep. The result is broadcast so that these duplicates are resolved map-side. Only the remaining rows are shuffled.

Texts are compared by SHA-256 digest after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty. Each group keeps its smallest ``doc_id``; a null id is kept only if the group has no other.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from clickloom.llm.batches import unique_column_name
from clickloom.workspace import materialize

# Limits the broadcast size. Any digest in more than 1 / HEAVY_HITTER_COUNTERS of all rows is resolved map-side.
HEAVY_HITTER_COUNTERS = 10_000

# Matches whitespace runs other than a single space, which is by far the most common case and needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the normalized text as lowercase hex."""
    return sha2(
        regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def duplicate_groups(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows with the same id and text each count towards ``group_size``, and are all ``kept`` if their id is ``keep_id``.
    """
    digests = materialize(
        docs.select("doc_id", unhex(text_digest("text")).alias("digest")), "digests"
    )
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    is_heavy_hitter = col("group_size").isNotNull()
    digest_window = Window.partitionBy("digest")
    long_tail = joined.where(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    groups = joined.where(is_heavy_hitter).unionByName(long_tail)
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    digest_col, keep_id_col, row_num_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    hashed = docs.withColumn(digest_col, unhex(text_digest("text")))
    heavy_hitters = find_heavy_hitters(
        materialize(
            hashed.select("doc_id", col(digest_col).alias("digest")), "digests"
        ),
        counters,
    )
    heavy_hitters = broadcast(
        heavy_hitters.select(
            col("digest").alias(digest_col), col("keep_id").alias(keep_id_col)
        )
    )
    candidates = hashed.join(heavy_hitters, digest_col, "left").where(
        col(keep_id_col).isNull() | (col(keep_id_col) == docs.doc_id)
    )
    row_num = row_number().over(
        Window.partitionBy(digest_col).orderBy(asc_nulls_last("doc_id"))
    )
    return (
        candidates.withColumn(row_num_col, row_num)
        .where(col(row_num_col) == 1)
        .drop(digest_col, keep_id_col, row_num_col)
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and the exact ``group_size`` for up to about ``counters`` duplicated digests.

    The result includes every duplicated digest that accounts for more than ``1 / (counters + 1)`` of the rows.
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries((batch["key"].to_numpy() for batch in batches), counters)
        yield pa.record_batch(list(summary), names=["key", "weight"])

    keyed = digests.withColumn("key", xxhash64("digest"))
    summaries = (
        keyed.select("key")
        .mapInArrow(summarize_partition, "key long, weight long")
        .groupBy("key")
    )
    candidates = (
        summaries.agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), "key")
        .limit(counters)
    )
    exact_counts = (
        keyed.join(broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(exact_counts.where(col("group_size") > 1), "heavy-hitters")


def misra_gries(
    batches: Iterable[np.ndarray], counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``counters`` frequent keys and their counts, underestimated by at most ``rows / (counters + 1)``.

    Each batch is merged into the summary in one step (Agarwal et al., "Mergeable Summaries", 2012).
    """
    keys, counts = np.empty((2, 0), np.int64)
    for batch in batches:
        keys, inverse = np.unique(np.concatenate([keys, batch]), return_inverse=True)
        totals = np.bincount(inverse[len(counts) :], minlength=len(keys))
        totals[inverse[: len(counts)]] += counts
        if len(keys) > counters:
            totals -= np.partition(totals, -counters - 1)[-counters - 1]
        keys = keys[totals > 0]
        counts = totals[totals > 0]
    return keys, counts
