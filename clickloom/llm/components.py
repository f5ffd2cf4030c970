"""Connected components, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.operators.graphs import connected_components
from clickloom.operators.skew import salted_join
from clickloom.workspace import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(num_nodes)``.

    This lets a task emit one edge from each node to its root instead of every edge it found.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` in the edges ``(a, b)``, with the smallest id in its component as ``component_id``."""
    labelled = materialize(connected_components(edges), "components")
    min_ids = labelled.groupBy("component").agg(F.min("node").alias("component_id"))
    return salted_join(labelled, min_ids, ["component"]).select(
        col("node").alias("id"), "component_id"
    )
