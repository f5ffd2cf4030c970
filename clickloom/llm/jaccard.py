"""An exact Jaccard self-join on word shingles, using set-relation skipping.

Implements both techniques from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (VLDB 2017). Index-level skipping prunes blocks of the inverted lists by size and position (``jaccard_index``).
Answer-level skipping derives a set's results from those of a highly similar set and the few shingles in which they
differ (``shingle_sets``, applied by ``jaccard_tiles``). Shingles are compared by their 64-bit hashes.
"""

import hashlib
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, row_number, struct

from clickloom.llm.batches import add_computed_columns, unique_column_name
from clickloom.llm.components import find_connected_components
from clickloom.llm.jaccard_index import (
    ShingleOrder,
    find_candidate_unit_pairs,
    extract_prefixes,
)
from clickloom.llm.jaccard_tiles import link_candidate_units, compare_within_buckets
from clickloom.llm.joins import broadcast_join_if_small
from clickloom.llm.shingle_sets import JaccardSimilarity
from clickloom.llm.text import minhash_band_keys
from clickloom.operators.skew import salted_join
from clickloom.workspace import materialize

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# MinHash bands and hashes per band, chosen so near-duplicates collide but texts that only share a passage rarely do.
FAMILY_KEYS, KEY_HASHES = 8, 6


def similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    counter_bits: int = 20,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased. A shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. Null and blank
    texts have no shingles and are never linked, nor are rows with a null id. Rows with the same id are treated as one
    document with the union of their links.

    The remaining parameters only affect performance. ``counter_bits`` (8 to 26) sizes the shingle frequency table;
    larger corpora benefit from more bits. Each task compares about ``2 * block_shingles`` shingles at a time.
    """
    similarity = JaccardSimilarity(width, Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    profiles = _build_shingle_profiles(
        texts, similarity, ShingleOrder(texts, similarity, counter_bits)
    )

    # Deduplicate identical shingle sets, keeping the smallest id as the representative.
    valid_profiles = profiles.where(col("id").isNotNull() & (col("size") > 0))
    representative = F.min(struct("id", "size", "keys")).alias("first")
    sets = materialize(
        valid_profiles.groupBy("digest")
        .agg(representative)
        .select("digest", "first.*"),
        "sets",
    )
    duplicate_edges = salted_join(
        valid_profiles.select(col("id").alias("copy"), "digest"),
        sets.select("digest", "id"),
        ["digest"],
    )

    texts = texts.where(col("text").rlike(WORD_CHARACTER))
    units = compare_within_buckets(texts, sets, similarity, block_shingles)
    prefixes = broadcast_join_if_small(
        valid_profiles.select("id", "size", "front"),
        units.select("id", "unit", "alone"),
        "id",
    )
    cross_unit_edges = link_candidate_units(
        texts,
        units,
        find_candidate_unit_pairs(prefixes, similarity),
        similarity,
        block_shingles,
    )

    edges = cross_unit_edges.union(units.select("id", "root")).union(
        duplicate_edges.select("copy", "id")
    )
    labelled = profiles.select("id", "size").join(
        find_connected_components(edges), "id", "left"
    )
    return labelled.select("id", "size", coalesce("component_id", "id")).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per :func:`similar_groups` group, the one with the smallest ``doc_id``, preserving all columns.

    Rows with a null id are always kept.
    """
    groups = (
        similar_groups(docs, width, threshold)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_representative = col("doc_id") == col("component_id")
    duplicates = materialize(
        groups.where(~is_representative | (col("count") > 1)), "near-duplicates"
    )
    unique_docs = broadcast_join_if_small(
        docs, duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    same_id_docs = broadcast_join_if_small(
        docs,
        duplicates.where(is_representative).select("doc_id"),
        "doc_id",
        "left_semi",
    )
    rank_col = unique_column_name(docs, "place")
    same_id_docs = same_id_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    )
    return unique_docs.union(same_id_docs.where(col(rank_col) == 1).drop(rank_col)).to(
        docs.schema
    )


def _build_shingle_profiles(
    texts: DataFrame, similarity: JaccardSimilarity, order: ShingleOrder
) -> DataFrame:
    """Materialize each text's set size, digest, band keys and prefix. Full sets are rebuilt only when compared."""

    def compute_profiles(batch: pa.Array) -> list:
        shingles = similarity.shingles(batch)
        sets = order.sorted_sets(shingles)
        digests = [
            hashlib.blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in sets
        ]
        band_keys = minhash_band_keys(shingles, FAMILY_KEYS, KEY_HASHES)
        return [
            sets.lengths,
            digests,
            band_keys.to_lists(),
            extract_prefixes(sets, similarity).to_lists(),
        ]

    schema = "size long, digest binary, keys array<long>, front array<long>"
    return materialize(
        add_computed_columns(texts, "text", compute_profiles, schema, keep=["id"]),
        "profiles",
    )
