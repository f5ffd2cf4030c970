"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Queries and insertions are processed in batches so that the work can be vectorized.
"""

from collections.abc import Sequence

import numpy as np

from clickloom.llm.ragged import concat_ranges

NO_NEIGHBOUR = -1
ENTRY_POINT = 0
BATCH_SIZE = 512


class Graph:
    """HNSW index. ``layers[0]`` has an adjacency row per point; each higher layer covers a shorter prefix of them.

    Points must be in random order, since their position replaces HNSW's random level assignment.
    """

    def __init__(self, points: np.ndarray, layers: Sequence[np.ndarray]):
        self.points = points.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, merge_threshold: float
    ) -> tuple["Graph", np.ndarray]:
        """Insert all points and return the graph and each point's host (the node that represents it).

        A point whose cosine similarity to a node is at least ``merge_threshold`` is assigned to that node instead
        of being inserted. Otherwise, a cluster of near-duplicates would saturate each other's neighbour lists and
        fill the beam of every nearby search.
        """
        layer_sizes = [len(points)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(
            points,
            [
                np.full((size, 2 * degree), NO_NEIGHBOUR, np.int32)
                for size in layer_sizes
            ],
        )
        hosts, start = np.arange(len(points)), 1
        while start < len(points):
            rows = np.arange(start, min(start + min(start, BATCH_SIZE), len(points)))
            hosts[rows] = graph._insert(rows, degree, beam, merge_threshold)
            start += len(rows)
        return graph, hosts

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest nodes, closest first, and their cosine similarities."""
        return self._descend(
            queries.astype(np.float32), [beam] + [1] * (len(self.layers) - 1)
        )[0]

    def _descend(
        self, queries: np.ndarray, beams: Sequence[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search the layers top-down, seeding each from the one above. Returns the results bottom layer first."""
        nodes = np.full((len(queries), 1), ENTRY_POINT, np.int32)
        results = []
        for layer, beam in zip(reversed(self.layers), reversed(beams)):
            nodes, cosines = self._walk(layer, queries, nodes[:, :beam], beam)
            results.insert(0, (nodes, cosines))
        return results

    def _walk(
        self, layer: np.ndarray, queries: np.ndarray, seeds: np.ndarray, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Run beam search on one layer, expanding each query's closest unexpanded node until none remain."""
        nodes = np.pad(
            seeds, ((0, 0), (0, beam - seeds.shape[1])), constant_values=NO_NEIGHBOUR
        )
        cosines = self._cosines(queries, nodes)
        unexpanded = nodes != NO_NEIGHBOUR
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, NO_NEIGHBOUR] = True
        while len(active := active[unexpanded[active].any(axis=1)]):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_cosines = self._cosines(
                queries[active], np.where(is_new, neighbours, NO_NEIGHBOUR)
            )

            improves = new_cosines.max(axis=1) > cosines[active, -1]
            rows = active[improves]
            order = np.argsort(
                -np.hstack([cosines[rows], new_cosines[improves]]),
                axis=1,
                kind="stable",
            )[:, :beam]
            for current, new in (
                (nodes, neighbours),
                (cosines, new_cosines),
                (unexpanded, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new[improves]]), order, axis=1
                )
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NEIGHBOUR, -np.inf, dot_products)

    def _insert(
        self, rows: np.ndarray, degree: int, beam: int, merge_threshold: float
    ) -> np.ndarray:
        points = self.points[rows]
        results = self._descend(
            points, [beam if rows[0] < len(layer) else 1 for layer in self.layers]
        )
        hosts = np.where(
            results[0][1][:, 0] >= merge_threshold, results[0][0][:, 0], rows
        )
        # Points in the same batch are not in the graph yet, so compare them pairwise.
        batch_cosines = points @ points.T
        np.fill_diagonal(batch_cosines, -np.inf)
        can_merge = np.tril(batch_cosines >= merge_threshold)
        for i in np.flatnonzero(can_merge.any(axis=1) & (hosts == rows)):
            hosts[i] = next(iter(rows[can_merge[i] & (hosts == rows)]), rows[i])

        for layer, (nodes, _) in zip(self.layers, results):
            if len(new := np.flatnonzero((hosts == rows) & (rows < len(layer)))):
                batch_neighbours = np.argsort(-batch_cosines[np.ix_(new, new)], axis=1)[
                    :, : min(degree, len(new) - 1)
                ]
                candidates = np.hstack([nodes[new], rows[new][batch_neighbours]])
                self._connect(
                    layer, rows[new], self._diverse(rows[new], candidates, degree)
                )
        return hosts

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges and prune neighbour lists that exceed the maximum degree."""
        max_degree = layer.shape[1]
        layer[nodes, : neighbours.shape[1]] = neighbours
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        missing_edges = np.flatnonzero(
            (targets != NO_NEIGHBOUR) & (layer[targets] != sources[:, None]).all(axis=1)
        )
        missing_edges = missing_edges[np.argsort(targets[missing_edges], kind="stable")]
        unique_targets, inverse, counts = np.unique(
            targets[missing_edges], return_inverse=True, return_counts=True
        )
        incoming = np.full(
            (len(unique_targets), counts.max(initial=1)), NO_NEIGHBOUR, np.int32
        )
        incoming[inverse, concat_ranges(0, counts)] = sources[missing_edges]

        merged = -np.sort(-np.hstack([layer[unique_targets], incoming]), axis=1)
        layer[unique_targets] = merged[:, :max_degree]
        overflowing = np.flatnonzero(merged[:, max_degree] != NO_NEIGHBOUR)
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            layer[unique_targets[batch]] = self._diverse(
                unique_targets[batch], merged[batch], max_degree
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours, nearest first, skipping any closer to a selected one than to the node."""
        cosines = self._cosines(self.points[nodes], candidates)
        order = np.argsort(-cosines, axis=1, kind="stable")[:, : 3 * k]
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.points[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_selected = candidates != NO_NEIGHBOUR
        for i in range(candidates.shape[1]):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & occludes[:, i, i + 1 :]
            )
        top_k = np.argsort(~is_selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(
            np.where(is_selected, candidates, NO_NEIGHBOUR), top_k, 1
        )
