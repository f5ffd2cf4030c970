"""Iterative graph algorithms over edge tables.

Each iteration is materialized in the shared working directory, so losing an executor recomputes at most one
iteration. Joins on nodes are salted to handle skew from high-degree nodes.
"""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from clickloom.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    get_single_task_rows,
    replicate_per_salt,
    salted_join,
    with_salt,
)
from clickloom.workspace import (
    cached,
    materialize,
    new_temp_path,
    get_shuffle_partitions,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with its connected ``component``.

    Each iteration merges a node into the node with the lowest hash among its lowest-hashed neighbour and that
    neighbour's neighbours. This contracts any graph by a constant factor on average, so even a long chain takes a
    logarithmic number of iterations (based on Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Self-loops are ignored.
    """
    mappings = []
    symmetric_edges = _build_symmetric_edges(edges)
    edge_count = symmetric_edges.count()
    while edge_count or not mappings:
        hot_keys = find_hot_keys(symmetric_edges, ["a"], edge_count)
        mappings.append(
            _find_merge_targets(symmetric_edges, hot_keys, seed=len(mappings))
        )
        contracted_edges = symmetric_edges.where(col("a") < col("b"))
        for endpoint in ("a", "b"):
            joined_df = salted_join(
                contracted_edges,
                mappings[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                hot=hot_keys,
            )
            contracted_edges = joined_df.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        symmetric_edges = _build_symmetric_edges(contracted_edges)
        edge_count = symmetric_edges.count()

    def compose_mappings(
        later_mapping: DataFrame, earlier_mapping: DataFrame
    ) -> DataFrame:
        joined_df = salted_join(
            earlier_mapping,
            later_mapping.toDF("component", "final"),
            ["component"],
            "left",
        )
        return joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def _find_merge_targets(edges: DataFrame, hot_keys: list[int], seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = edges.groupBy("a").agg(min_by("b", hash_node("b")).alias("b"))
    two_hop_paths = salted_join(
        min_neighbours, min_neighbours.toDF("b", "c"), ["b"], hot=hot_keys
    )
    target = when(hash_node("b") < hash_node("c"), col("b")).otherwise(col("c"))
    return materialize(
        two_hop_paths.select(col("a").alias("node"), target.alias("component")),
        "components",
    )


def _build_symmetric_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    canonical_edges = edges.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_edges.distinct().select(inline(both_directions)), "components"
    )


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the distinct ``sources`` (``node``) over ``memberships`` (``node``, ``group``).

    Returns each reachable ``node``, its distance in ``hops`` and the smallest ``source`` at that distance. The search
    alternates between nodes and groups of the bipartite graph, which avoids a self-join of each group's members.
    The edges are partitioned and cached once per direction, so each hop shuffles only the frontier.
    """
    spark = memberships.sparkSession
    edges = materialize(memberships.distinct(), "memberships")
    edge_count = edges.count()
    hot_keys = {
        endpoint: find_hot_keys(edges, [endpoint], edge_count)
        for endpoint in ("node", "group")
    }
    output_dir = new_temp_path(spark, "distances")
    initial_frontier = sources.select("node", col("node").alias("source"))

    def materialize_level(level_df: DataFrame, hops: int) -> DataFrame:
        level_df.write.parquet(f"{output_dir}/hops={hops}")
        return spark.read.schema(initial_frontier.schema).parquet(
            f"{output_dir}/hops={hops}"
        )

    def expand_frontier(
        partitioned_edges: DataFrame, frontier: DataFrame, from_col: str, to_col: str
    ) -> DataFrame:
        joined_df = partitioned_edges.join(
            replicate_per_salt(frontier, [from_col], hot_keys[from_col]),
            [from_col, SALT_COLUMN],
        )
        return joined_df.groupBy(to_col).agg(F.min("source").alias("source"))

    hops = 0
    frontier, groups = materialize_level(initial_frontier, hops), edges.limit(0)
    with _prepartition_links(
        edges, "node", hot_keys["node"], edge_count
    ) as edges_by_node:
        with _prepartition_links(
            edges, "group", hot_keys["group"], edge_count
        ) as edges_by_group:
            # Edges are undirected, so only the previous level needs to be excluded, not the full visited set.
            while not frontier.isEmpty():
                hops += 1
                new_groups = expand_frontier(
                    edges_by_node, frontier, "node", "group"
                ).join(groups, "group", "left_anti")
                groups = materialize(new_groups, "groups")
                frontier = materialize_level(
                    expand_frontier(edges_by_group, groups, "group", "node").join(
                        frontier, "node", "left_anti"
                    ),
                    hops,
                )
    return (
        spark.read.schema(initial_frontier.schema)
        .parquet(output_dir)
        .select("node", "hops", "source")
    )


def _prepartition_links(
    edges: DataFrame, key: str, hot_keys: list[int], edge_count: int
) -> AbstractContextManager[DataFrame]:
    """Cache the edges salted, partitioned and sorted by ``key``, so that joins on it shuffle only the other side."""
    spark = edges.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark),
        2 + edge_count // (get_single_task_rows(spark) + 1),
    )
    return cached(
        with_salt(edges, [key], hot_keys)
        .repartition(num_partitions, key, SALT_COLUMN)
        .sortWithinPartitions(key, SALT_COLUMN)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over the weighted edges ``(src, dst, share)``, where each node's outgoing shares sum to 1.

    Returns ``node`` and ``score``. Dangling nodes (no outgoing edges) distribute their score evenly over all nodes.
    """
    # Add a zero-weight self-loop to every node so that nodes without incoming edges stay in each iteration's result.
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    self_loops = nodes.select(
        col("node").alias("src"), col("node").alias("dst"), lit(0.0).alias("share")
    )
    all_edges = materialize(edges.unionByName(self_loops), "page-rank")
    is_self_loop = col("share") == 0
    edge_count, node_count = all_edges.agg(count("*"), count_if(is_self_loop)).first()
    scores = all_edges.where(is_self_loop).select(
        "src", lit(1 / max(node_count, 1)).alias("score")
    )
    hot_keys = find_hot_keys(all_edges, ["src"], edge_count)

    # Partition and cache the edges once, so that each iteration shuffles only the scores.
    with _prepartition_links(
        all_edges, "src", hot_keys, edge_count
    ) as partitioned_edges:
        for _ in range(iterations if node_count else 0):
            observation = Observation()
            contributions = (
                partitioned_edges.join(
                    replicate_per_salt(scores, ["src"], hot_keys), ["src", SALT_COLUMN]
                )
                .groupBy(col("dst").alias("src"))
                .agg(F.sum(col("score") * col("share") * damping).alias("score"))
            )
            contributions = materialize(
                contributions.observe(observation, F.sum("score").alias("total")),
                "page-rank",
            )
            # The score not propagated along edges is the teleport probability plus the score of the dangling nodes.
            scores = contributions.withColumn(
                "score", col("score") + (1 - observation.get["total"]) / node_count
            )
    return scores.withColumnRenamed("src", "node")
