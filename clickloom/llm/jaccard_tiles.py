"""Exact comparison of similar sets in *tiles*: bounded-size groups of texts that are compared within one task.

Sets that share a MinHash band key form an LSH *bucket* (the ``family`` column). A large bucket is hash-partitioned
into blocks, and a few of its sets, the *bridges*, are replicated to every block. Comparing each block splits the
bucket into *units*, which need no further internal comparison: either all sets connected to one bridge, or the
remaining similar sets of one block. A *piece* is the part of a unit within one block. Bucketing is only an
optimization; the prefix index determines which units still have to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.batches import SLICE_SIZE, bounded_slices, map_sorted_groups
from clickloom.llm.components import find_local_roots
from clickloom.llm.joins import broadcast_join_if_small
from clickloom.llm.ragged import mark_run_starts
from clickloom.llm.shingle_sets import JaccardSimilarity, pairwise_overlaps_via_pivot
from clickloom.operators.skew import salted_join
from clickloom.workspace import materialize

NUM_BRIDGES = 6

# Minimum weight of a set, in shingles. This also bounds the number of sets per tile.
MIN_WEIGHT = 512


def compare_within_buckets(
    texts: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Compare the sets (``id``, ``size``, ``keys``) within their LSH buckets.

    Returns each set's ``unit``, ``piece``, ``weight`` and singleton flag (``alone``), and a ``root`` that it
    is connected to, which may be the set itself.
    """

    def assign_units(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, is_bridge, is_home = (
            np.asarray(batch[name]) for name in ("id", "is_bridge", "is_home")
        )
        root_ids, unit_ids, piece_ids = np.empty((3, len(batch)), np.int64)
        for rows, roots, is_near_medoid in _compare_tiles(batch, similarity):
            is_residual = is_near_medoid[roots] & ~is_bridge[rows][roots]
            root_ids[rows] = ids[rows][roots]
            unit_ids[rows] = np.where(
                is_residual, ids[rows][is_residual.argmax()], root_ids[rows]
            )
            home_rows = rows[is_home[rows]]
            _, first_indices, inverse_indices = np.unique(
                unit_ids[home_rows], return_index=True, return_inverse=True
            )
            piece_ids[home_rows] = ids[home_rows[first_indices]][inverse_indices]
        yield pa.record_batch(
            [ids, root_ids, unit_ids, piece_ids], names=["id", "root", "unit", "piece"]
        ).filter(is_home)

    sets = sets.select("id", "keys", greatest("size", lit(MIN_WEIGHT)).alias("weight"))
    tiled_texts = broadcast_join_if_small(
        texts, materialize(_assign_bucket_tiles(sets, block_shingles), "seats"), "id"
    )
    sort_cols = [desc("is_bridge"), "id"]
    unit_assignments = map_sorted_groups(
        tiled_texts,
        "tile",
        sort_cols,
        assign_units,
        "id long, root long, unit long, piece long",
    )
    coalesced_cols = {name: coalesce(name, "id") for name in ("root", "unit", "piece")}
    units = (
        sets.drop("keys")
        .join(unit_assignments, "id", "left")
        .withColumn("alone", isnull("unit"))
        .withColumns(coalesced_cols)
    )
    return materialize(units, "units")


def link_candidate_units(
    texts: DataFrame,
    units: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
) -> DataFrame:
    """Compare the sets of each candidate unit pair and return edges ``(a, b)`` spanning the connected components."""

    def find_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch["id"].to_numpy()
        root_ids = np.concatenate(
            [ids[rows][roots] for rows, roots, _ in _compare_tiles(batch, similarity)]
        )
        yield pa.record_batch([ids, root_ids], names=["a", "b"]).filter(ids != root_ids)

    tile_assignments = materialize(
        _assign_candidate_tiles(units, candidates, block_shingles), "seats"
    )
    return map_sorted_groups(
        broadcast_join_if_small(texts, tile_assignments, "id"),
        "tile",
        ["id"],
        find_edges,
        "a long, b long",
    )


def _assign_bucket_tiles(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Assign sets to tiles by bucket. A set's bucket is the smallest id that it shares a band key with."""
    band_keys = sets.select("id", "weight", explode("keys").alias("key"))
    shared_keys = (
        band_keys.groupBy("key")
        .agg(F.min("id").alias("family"), count("*").alias("holders"))
        .where("holders > 1")
    )
    members = salted_join(band_keys, shared_keys, ["key"]).groupBy("id")
    members = materialize(
        members.agg(F.min("family").alias("family"), F.max("weight").alias("weight")),
        "families",
    )
    bucket_stats = members.groupBy("family").agg(
        count("*").alias("members"),
        ceil(F.sum("weight") / block_shingles).alias("blocks"),
    )
    home_block = _hash_bucket("id", "blocks")
    is_bridge = (col("id") == col("family")) | (
        _hash_bucket("id", "members") < NUM_BRIDGES
    )
    target_blocks = when(is_bridge, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(home_block)
    )
    assignments = salted_join(members, bucket_stats, ["family"]).withColumn(
        "block", explode(target_blocks)
    )
    tile = xxhash64("family", "block")
    is_home = col("block") == home_block
    return assignments.select(
        "id", tile.alias("tile"), is_bridge.alias("is_bridge"), is_home.alias("is_home")
    )


def _assign_candidate_tiles(
    units: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign piece pairs to tiles by the larger piece (``host``), batching its partners into about one block each."""
    pieces = units.groupBy("unit", "piece").agg(F.sum("weight").alias("weight"))
    pairs = candidates
    for side in ("a", "b"):
        pairs = pairs.join(
            pieces.select(
                col("unit").alias(side), struct("weight", "piece").alias(f"of_{side}")
            ),
            side,
        )
    piece_pairs = pairs.select(
        greatest("of_a", "of_b")["piece"].alias("host"),
        least("of_a", "of_b").alias("guest"),
    )
    piece_pairs = materialize(piece_pairs, "visits")
    tile_counts = piece_pairs.groupBy("host").agg(
        ceil(F.sum("guest.weight") / block_shingles).alias("parties")
    )
    tile = xxhash64("host", _hash_bucket("guest.piece", "parties")).alias("tile")
    assignments = salted_join(piece_pairs, tile_counts, ["host"]).select(
        tile, explode(array("host", "guest.piece")).alias("piece")
    )
    return assignments.distinct().join(units, "piece").select("id", "tile")


def _hash_bucket(key: str, num_buckets: Column | str) -> Column:
    return pmod(xxhash64(key), num_buckets)


def _compare_tiles(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's row indices, local component roots, and a mask of the rows similar to its medoid.

    A root is the first row of a connected component. The medoid is the set with the most similar sets in the tile.
    """
    tile_offsets = np.append(
        np.flatnonzero(mark_run_starts(batch["tile"].to_numpy())), len(batch)
    )
    tile_bytes = np.add.reduceat(
        pc.binary_length(batch["text"]).to_numpy(), tile_offsets[:-1]
    )
    for tile_slice in bounded_slices(tile_bytes, SLICE_SIZE):
        start_row = tile_offsets[tile_slice.start]
        all_sets, _ = similarity.shingles(
            batch["text"][start_row : tile_offsets[tile_slice.stop]]
        ).tally()
        for tile in range(tile_slice.start, tile_slice.stop):
            rows = np.arange(tile_offsets[tile], tile_offsets[tile + 1])
            sets = all_sets.take(rows - start_row)
            overlaps = pairwise_overlaps_via_pivot(sets)
            sizes = sets.lengths
            roots = find_local_roots(
                len(rows), *np.nonzero(np.tril(similarity.links(overlaps, sizes), -1))
            )
            is_similar = 3 * overlaps >= sizes[:, None] + sizes
            yield rows, roots, is_similar[is_similar.sum(axis=1).argmax()]
