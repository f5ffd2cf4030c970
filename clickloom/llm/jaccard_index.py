"""Candidate generation for the Jaccard join, using prefix filtering over each set's rarest shingles.

Under any fixed shingle order, the first few shingles shared by two similar sets fall in a short prefix of both, so
only the prefixes are indexed. The order only affects the number of false positives; it never causes a missed match.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from clickloom.llm.batches import (
    SLICE_SIZE,
    bounded_slices,
    map_batches,
    map_sorted_groups,
    split_batches,
)
from clickloom.llm.ragged import (
    Ragged,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
)
from clickloom.llm.shingle_sets import JaccardSimilarity

# Prefixes are long enough for similar sets to co-occur in several inverted lists, which rarely happens by chance.
# Small sets require less overlap, since a longer prefix would include their high-frequency shingles.
MAX_PREFIX_OVERLAP = 4
SHINGLES_PER_PREFIX_OVERLAP = 16

COUNTER_STRIPES = 256


class ShingleOrder:
    """Orders shingles by ascending corpus frequency, estimated with a table of ``2 ** bits`` hashed counters."""

    def __init__(self, docs: DataFrame, similarity: JaccardSimilarity, bits: int):
        self.shift = np.uint64(64 - bits)
        self.ranks = np.empty(1 << bits, np.uint32)
        self.ranks[
            np.argsort(_count_shingles(docs, similarity, bits), kind="stable")
        ] = np.arange(1 << bits)

    def sorted_sets(self, shingles: Ragged) -> Ragged:
        """Replace each hash's high bits with their counter's rank (a bijection), then sort and deduplicate each row."""
        ranks = self.ranks[(shingles.values >> self.shift).view(np.int64)].astype(
            np.uint64
        )
        return shingles.holding(
            ranks << self.shift | shingles.values & (1 << self.shift) - 1
        ).tally()[0]


def min_prefix_overlap(sizes: np.ndarray, similarity: JaccardSimilarity) -> np.ndarray:
    """Return, for each set size, the guaranteed prefix overlap with any similar set of equal or greater size."""
    return np.minimum(
        (sizes // SHINGLES_PER_PREFIX_OVERLAP).clip(1, MAX_PREFIX_OVERLAP),
        similarity.least_overlap(sizes),
    )


def extract_prefixes(sets: Ragged, similarity: JaccardSimilarity) -> Ragged:
    """Return the prefix of each sorted set that must be indexed."""
    lengths = (
        sets.lengths
        - similarity.least_overlap(sets.lengths)
        + min_prefix_overlap(sets.lengths, similarity)
    )
    return Ragged(
        sets.values[concat_ranges(sets.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )


def find_candidate_unit_pairs(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the unit pairs ``(a, b)`` that may contain a pair of similar sets.

    ``sets`` holds each set's ``size``, prefix (``front``), ``unit`` and singleton flag (``alone``). A unit gets one
    posting per inverted list, with the loosest bounds of its sets, so near-duplicates do not make the lists longer.
    """
    numerator = similarity.threshold.numerator
    denominator = similarity.threshold.denominator
    max_prior_overlap = greatest(
        least(floor(col("size") / SHINGLES_PER_PREFIX_OVERLAP), lit(MAX_PREFIX_OVERLAP))
        - 1,
        lit(0),
    )
    max_overlap = least(col("size") - col("position") + max_prior_overlap, "size")
    max_match_size = floor(max_overlap * (numerator + denominator) / numerator) - col(
        "size"
    )
    postings = sets.select(
        "unit", "alone", "size", posexplode("front").alias("position", "shingle")
    )
    postings = postings.select(
        "shingle",
        "unit",
        "size",
        greatest(max_match_size, lit(0)).alias("reach"),
        "alone",
    )
    merged_postings = postings.where(~col("alone")).groupBy("shingle", "unit")
    merged_postings = merged_postings.agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, units, sizes, max_match_sizes = (
            batch[name].to_numpy() for name in ("shingle", "unit", "size", "reach")
        )
        for smaller, larger in skip_scan(shingles, sizes, max_match_sizes):
            required_overlap = min_prefix_overlap(sizes[smaller], similarity)
            yield pa.record_batch(
                [*np.sort([units[smaller], units[larger]], axis=0), required_overlap],
                names=["a", "b", "needed"],
            )

    inverted_index = postings.where("alone").drop("alone").unionByName(merged_postings)
    cooccurrences = map_sorted_groups(
        inverted_index,
        "shingle",
        ["size", desc("reach")],
        generate_pairs,
        "a long, b long, needed long",
    )
    has_required_overlap = (count("*") >= F.min("needed")).alias("enough")
    return (
        cooccurrences.groupBy("a", "b")
        .agg(has_required_overlap)
        .where("enough")
        .select("a", "b")
    )


def skip_scan(
    shingles: np.ndarray, sizes: np.ndarray, max_match_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of postings in the same inverted list that satisfy each other's size bound, skipping the rest.

    ``max_match_sizes`` holds the size of the largest set each posting's set could match, given the shingle's position.
    Each list must be sorted into blocks of equal size, and each block by position, i.e. by descending bound. A probe
    then skips blocks whose sets are too large, and stops in every other block at the first bound that is too small.
    """
    radix = max(sizes.max(), max_match_sizes.max()) + 1
    is_block_start = mark_run_starts(shingles, sizes)
    list_ids = np.cumsum(mark_run_starts(shingles))
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    posting_keys = block_ids * radix - max_match_sizes
    block_keys = (list_ids * radix + sizes)[block_starts]
    block_counts = np.maximum(
        np.searchsorted(block_keys, list_ids * radix + max_match_sizes, side="right")
        - block_ids,
        0,
    )

    for probe_slice in bounded_slices(block_counts, SLICE_SIZE):
        probes = np.repeat(
            np.arange(probe_slice.start, probe_slice.stop), block_counts[probe_slice]
        )
        blocks = concat_ranges(block_ids[probe_slice], block_counts[probe_slice])
        starts = np.maximum(block_starts[blocks], probes + 1)
        counts = np.maximum(
            np.searchsorted(posting_keys, blocks * radix - sizes[probes], side="right")
            - starts,
            0,
        )
        for chunk in bounded_slices(counts, SLICE_SIZE):
            yield np.repeat(probes[chunk], counts[chunk]), concat_ranges(
                starts[chunk], counts[chunk]
            )


def _count_shingles(
    docs: DataFrame, similarity: JaccardSimilarity, bits: int
) -> np.ndarray:
    """Count shingles by hash prefix. Each task builds a local table; the tables are summed in parallel by stripe."""
    schema = "stripe long, counts array<long>"
    stripe_width = (1 << bits) // COUNTER_STRIPES

    def encode_nonzero_stripes(table: np.ndarray) -> pa.RecordBatch:
        stripes = np.flatnonzero(table.any(axis=1))
        counts = Ragged(
            table[stripes].ravel(), stripe_width * np.arange(len(stripes) + 1)
        )
        return pa.record_batch([stripes, counts.to_lists()], names=["stripe", "counts"])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(
                table,
                (similarity.shingles(batch["text"]).values >> 64 - bits).view(np.int64),
                1,
            )
        yield encode_nonzero_stripes(table.reshape(COUNTER_STRIPES, stripe_width))

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros((COUNTER_STRIPES, stripe_width), np.int64)
        for batch in batches:
            for stripe, counts in zip(
                batch["stripe"].to_pylist(), Ragged.of_lists(batch["counts"])
            ):
                table[stripe] += counts
        return table

    partial_counts = map_batches(
        docs.select("text"), count_partition, schema
    ).repartition("stripe")
    total_counts = map_batches(
        partial_counts,
        lambda batches: [encode_nonzero_stripes(sum_stripes(batches))],
        schema,
    )
    return sum_stripes(total_counts.toArrow().to_batches()).ravel()
