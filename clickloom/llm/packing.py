"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each example consumes capacity in three dimensions: tokens, one segment, and loss tokens. A sequence is filled
greedily by picking the example whose demand vector best aligns with the remaining capacity (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011). Examples are hash-partitioned into shards, so every shard gets a
representative mix of sizes and all shards are packed in parallel.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickloom.llm.batches import (
    column_named,
    repartition_and_group,
    map_batches,
    split_batches,
    unique_column_name,
)
from clickloom.llm.bpe import ENCODING_SLICE_SIZE, Tokenizer, encode
from clickloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from clickloom.operators.skew import find_hot_keys, key_hash
from clickloom.workspace import materialize


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    max_tokens: int = 2048,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the ids into chunks of at most ``max_tokens``.

    Returns one row per chunk with ``doc_id``, its ``start`` and ``length`` within the document's ids, ``loss_tokens``
    (all but the first token, which is never predicted), ``ids_crc32`` over little-endian 32-bit ids, the document's
    ``doc_tokens``, and ``ids`` if ``with_ids`` is set. A null or empty text encodes to just ``end_id``. Duplicate rows
    are chunked independently.
    """
    metadata_ddl = (
        "start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long"
    )
    source_df = docs.select("doc_id", "text")
    schema = StructType(
        [
            source_df.schema[0],
            *StructType.fromDDL(
                metadata_ddl + (", ids array<int>" if with_ids else "")
            ),
        ]
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_SLICE_SIZE):
            encoded = tokenizer.encode(batch["text"])
            doc_lengths = encoded.lengths.astype(np.int64) + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = max_tokens * concat_ranges(0, chunk_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - starts, max_tokens)
            chunks = Ragged(
                np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<i4"),
                lengths_to_offsets(lengths),
            )
            checksums = np.fromiter(map(zlib.crc32, chunks), np.int64)
            columns = [
                batch["doc_id"].take(doc_idx),
                starts,
                lengths,
                lengths - 1,
                checksums,
                doc_lengths[doc_idx],
            ]
            yield pa.record_batch(
                columns + ([chunks.to_lists()] if with_ids else []), names=schema.names
            )

    return map_batches(source_df, chunk_batches, schema)


def build_instruction_examples(
    pairs: DataFrame, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    """Encode each ``prompt``, its ``response`` and ``end_id`` as one example, which :func:`pack` never splits.

    Adds or replaces ``ids``, ``length``, ``loss_mask`` and ``loss_tokens``. The loss mask covers the response and
    the end token, but never an example's first token. Null text is treated as empty.
    """
    prompt_ids_col = unique_column_name(pairs, "prompt_ids")
    encoded_df = encode(
        encode(pairs, tokenizer, "prompt").withColumnRenamed("ids", prompt_ids_col),
        tokenizer,
        "response",
    )
    ids = concat(prompt_ids_col, "ids", array(lit(end_id)))
    num_context_tokens = greatest(size(prompt_ids_col), lit(1))
    num_loss_tokens = size(ids) - num_context_tokens
    mask = concat(
        array_repeat(lit(False), num_context_tokens),
        array_repeat(lit(True), num_loss_tokens),
    )
    return encoded_df.withColumns(
        {
            "ids": ids,
            "length": size(ids),
            "loss_mask": mask,
            "loss_tokens": num_loss_tokens,
        }
    )


def pack(
    examples: DataFrame,
    key_cols: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    shard_size: int = 8192,
) -> DataFrame:
    """Pack examples by ``length`` and ``loss_tokens``, adding or replacing ``sequence_id`` and ``offset``.

    ``key_cols`` identify an example. Their hash selects the shard and breaks ties, so the result is independent of
    input partitioning, except for hot keys, which are redistributed by row id to avoid skew. Every row is assigned
    once, including duplicates, and offsets are contiguous from 0. An example that exceeds a limit on its own, or has
    a null or negative ``length`` or ``loss_tokens``, is returned with nulls in both output columns.
    """
    examples = examples.drop("sequence_id", "offset")
    hashed_df = materialize(
        examples.select(
            struct(*map(column_named, examples.columns)).alias("example"),
            xxhash64(*map(column_named, key_cols)).alias("draw"),
            monotonically_increasing_id().alias("row"),
            *(
                coalesce(col(name).cast("long"), lit(-1)).alias(name)
                for name in ("length", "loss_tokens")
            ),
        ),
        "packing",
    )
    num_rows = hashed_df.count()
    num_shards = max(1, math.ceil(num_rows / shard_size))
    is_hot_key = key_hash(["draw"]).isin(find_hot_keys(hashed_df, ["draw"], num_rows))
    hashed_df = hashed_df.withColumn(
        "draw", when(is_hot_key, xxhash64("row")).otherwise(col("draw"))
    ).drop("row")

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        demands = np.column_stack(
            [shard["length"], np.ones(len(shard), np.int64), shard["loss_tokens"]]
        )
        bin_ids, offsets = pack_bins(demands, np.array(astuple(limits)))
        placement = {
            "sequence_id": bin_ids * num_shards + key[0].as_py(),
            "offset": offsets,
        }
        placement = {
            name: pa.array(values, mask=bin_ids < 0)
            for name, values in placement.items()
        }
        return pa.table({"example": shard["example"], **placement})

    schema = StructType(
        [
            hashed_df.schema["example"],
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    shard_groups = repartition_and_group(
        hashed_df.withColumn("shard", pmod("draw", lit(num_shards))),
        ["shard"],
        num_shards,
    )
    return shard_groups.applyInArrow(pack_shard, schema).select(
        "example.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, array_cols: Sequence[str] = ("ids",)
) -> DataFrame:
    """Return one row per sequence with ``segment_lengths`` and the concatenated per-token ``array_cols``."""
    segments = sort_array(collect_list(struct("offset", "length", *array_cols)))
    flattened_cols = (flatten(segments[name]).alias(name) for name in array_cols)
    assigned_df = packed_df.where(col("sequence_id").isNotNull())
    return assigned_df.groupBy("sequence_id").agg(
        segments["length"].alias("segment_lengths"), *flattened_cols
    )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index (-1 if it cannot be packed) and its offset in the first dimension."""
    bins = np.full(len(demands), -1)
    offsets = np.zeros(len(demands), np.int64)
    valid_items = np.flatnonzero(((demands >= 0) & (demands <= capacity)).all(axis=1))
    # Group items with identical demands so each group is scored once. Groups are sorted by their first dimension.
    group_demands, group_ids, pending_counts = np.unique(
        demands[valid_items], axis=0, return_inverse=True, return_counts=True
    )
    queue = valid_items[np.argsort(group_ids, kind="stable")]
    queue_ends = np.cumsum(pending_counts)
    dim_weights = demands[valid_items].sum(axis=0) / capacity
    weighted_demands = group_demands * dim_weights / capacity**2
    demands_by_dim = group_demands.T.copy()

    current_bin = 0
    free_capacity = capacity.copy()
    num_packed = 0
    while num_packed < len(valid_items):
        num_candidates = demands_by_dim[0].searchsorted(free_capacity[0], side="right")
        fits = (pending_counts[:num_candidates] > 0) & (
            demands_by_dim[1:, :num_candidates] <= free_capacity[1:, None]
        ).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            free_capacity = capacity.copy()
            continue
        best_group = np.where(
            fits, weighted_demands[:num_candidates] @ free_capacity, -1
        ).argmax()
        item = queue[queue_ends[best_group] - pending_counts[best_group]]
        bins[item], offsets[item] = current_bin, capacity[0] - free_capacity[0]
        free_capacity -= group_demands[best_group]
        pending_counts[best_group] -= 1
        num_packed += 1
    return bins, offsets
