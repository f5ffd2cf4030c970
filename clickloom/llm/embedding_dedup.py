"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, which spreads large duplicate clusters evenly. Each graph is built
once and materialized. Every vector then queries every shard: one task per shard pair searches in both directions,
verifies the cosine similarities, and emits link counts and a spanning forest instead of all matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.batches import repartition_and_group
from clickloom.llm.components import find_local_roots, find_connected_components
from clickloom.llm.ragged import Ragged
from clickloom.llm.vector_shards import (
    SHARD_SCHEMA,
    SearchConfig,
    Shard,
    verify_candidate_pairs,
)
from clickloom.workspace import materialize

LINKS_SCHEMA = pa.schema(
    {"id": pa.int64(), "links": pa.int64(), "root": pa.int64(), "recall": pa.float64()}
)


def near_duplicate_groups(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    values_per_shard: int = 1 << 22,
    min_shards: int = 3,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) found to have a cosine similarity of at least ``config.threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the smallest id
    in its connected component), ``kept`` and, for linked vectors, the minimum ``audited_recall`` of the searches
    that found their links.

    Rows are never linked if the id is null, or if the vector is null, empty, all zeros, or contains a null or
    non-finite value. Only vectors of the same dimension are compared. Rows with the same id are deduplicated to
    the smallest valid vector. Each shard holds about ``values_per_shard`` values, and each task loads two shards.
    Cost grows with rows times shards, so shards should be as large as executor memory allows.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), col("embedding").cast("array<double>")
    )
    total_values = vectors.agg(F.sum(array_size("embedding"))).first()[0] or 0
    num_shards = max(min_shards, math.ceil(total_values / values_per_shard))
    links = materialize(
        _search_shards(_build_shards(vectors, num_shards, config), num_shards, config),
        "vector-links",
    )

    link_stats = links.groupBy("id").agg(
        F.sum("links").alias("n_links"), F.min("recall").alias("audited_recall")
    )
    components = find_connected_components(
        links.select(col("id").alias("a"), col("root").alias("b"))
    )
    component_id = coalesce("component_id", "id")
    joined = (
        vectors.select("id")
        .join(link_stats, "id", "left")
        .join(components, "id", "left")
    )
    return joined.select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        "audited_recall",
    )


def link_shards(left: Shard, right: Shard) -> pa.Table:
    """Return each linked vector's ``id``, number of ``links`` to the other shard, component ``root`` and ``recall``.

    Pass the same shard as both arguments to find links within it.
    """
    pairs, recall = _search(left, right)
    if left is right:
        self_pairs = np.column_stack([left.hosts, left.hosts])[
            left.hosts != np.arange(len(left.ids))
        ]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        links, _, pairs = verify_candidate_pairs(
            left, left, np.vstack([pairs, pairs[:, ::-1], self_pairs])
        )
        ids = left.ids
        hosts = left.hosts
        links = links - np.isin(left.hosts, self_pairs)
    else:
        reverse_pairs, reverse_recall = _search(right, left)
        *links, pairs = verify_candidate_pairs(
            left, right, np.vstack([pairs, reverse_pairs[:, ::-1]])
        )
        ids = np.concatenate([left.ids, right.ids])
        hosts = np.concatenate([left.hosts, right.hosts + len(left.ids)])
        links = np.concatenate(links)
        pairs = pairs + [0, len(left.ids)]
        recall = min(recall, reverse_recall)
    roots = ids[find_local_roots(len(ids), *pairs.T)[hosts]]
    return pa.table(
        {"id": ids, "links": links, "root": roots, "recall": np.full(len(ids), recall)}
    ).filter(links > 0)


def _search(query_shard: Shard, index_shard: Shard) -> tuple[np.ndarray, float]:
    beam, recall = index_shard.audited_beam(query_shard.vectors)
    queries, hosts = index_shard.balls_near(query_shard.vectors, beam).T
    return np.column_stack([query_shard.hosts[queries], hosts]), recall


def _build_shards(
    vectors: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    def build_index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        points = Ragged.of_lists(table["embedding"]).values.reshape(len(table), -1)
        index_table = Shard.build(table["id"].to_numpy(), points, config).to_rows()
        return index_table.append_column("shard", pa.repeat(key[1], len(table)))

    # Spark orders NaN above infinity, so a single comparison filters out both.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & ~exists("embedding", isnull)
        & col("id").isNotNull()
    )
    valid_df = (
        vectors.where(is_valid).groupBy("id").agg(F.min("embedding").alias("embedding"))
    )
    id_hash = xxhash64("id")
    sharded = valid_df.withColumns(
        {
            "draw": id_hash,
            "length": size("embedding"),
            "shard": pmod(id_hash, lit(num_shards)),
        }
    )
    indexed = repartition_and_group(
        sharded, ["length", "shard"], num_shards
    ).applyInArrow(build_index, f"{SHARD_SCHEMA}, shard long")
    return materialize(indexed, "graphs")


def _search_shards(
    indexed: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    def link_shard_pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (scalar.as_py() for scalar in key)
        shard_tables = {
            shard_id: table.filter(pc.field("shard") == shard_id)
            for shard_id in (low, high)
        }
        if not all(shard_tables.values()):
            return LINKS_SCHEMA.empty_table()
        shards = {
            shard_id: Shard.from_rows(rows, config)
            for shard_id, rows in shard_tables.items()
        }
        return link_shards(shards[low], shards[high])

    replicated = indexed.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    ).withColumns(
        {
            "length": size("vector"),
            "low": least("shard", "other"),
            "high": greatest("shard", "other"),
        }
    )
    shard_pairs = repartition_and_group(
        replicated, ["length", "low", "high"], num_shards * (num_shards + 1) // 2
    )
    return shard_pairs.applyInArrow(link_shard_pair, from_arrow_schema(LINKS_SCHEMA))
