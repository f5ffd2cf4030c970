"""Embedding shards with an HNSW index: row serialization, recall-tuned search and exact candidate verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.llm.hnsw import BATCH_SIZE, Graph
from clickloom.llm.ragged import Ragged, mark_run_starts, lengths_to_offsets

SHARD_SCHEMA = (
    "id long, vector array<double>, position long, host long, neighbours array<int>"
)

# Tolerance that exceeds the rounding error of the graph's single-precision cosine similarities.
MARGIN = 1e-4


@dataclass(frozen=True)
class SearchConfig:
    """Graph build and search parameters. The beam width doubles from ``beam`` until measured recall reaches ``recall``."""

    threshold: float = 0.95
    recall: float = 0.97
    audit_size: int = 256
    degree: int = 16
    build_beam: int = 48
    beam: int = 8

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or min(self.degree, self.build_beam, self.beam, self.audit_size) < 2
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and sizes must be at least 2"
            )


class Shard:
    """Double-precision unit vectors, grouped into clusters (``balls``) around representative graph nodes (``hosts``)."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        hosts: np.ndarray,
        graph: Graph,
        config: SearchConfig,
    ):
        self.ids = ids
        self.vectors = vectors
        self.hosts = hosts
        self.graph = graph
        self.search = config
        self.balls = Ragged(
            np.argsort(hosts, kind="stable"),
            lengths_to_offsets(np.bincount(hosts, minlength=len(ids))),
        )
        angles = np.arccos((vectors * vectors[hosts]).sum(axis=1).clip(-1, 1))
        self.radii = self.balls.holding(angles[self.balls.values]).reduce(np.maximum)

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig
    ) -> "Shard":
        """Build a shard from vectors, which must be finite, non-zero and in random order."""
        vectors = _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
        graph, hosts = Graph.build(
            vectors, config.degree, config.build_beam, config.threshold + MARGIN
        )
        return cls(ids, vectors, hosts, graph, config)

    @classmethod
    def from_rows(cls, rows: pa.Table, config: SearchConfig) -> "Shard":
        """Deserialize a shard from its rows, which may be in any order."""
        rows = rows.sort_by("position")
        width = 2 * config.degree
        vectors = Ragged.of_lists(rows["vector"]).values.reshape(len(rows), -1)
        neighbours = Ragged.of_lists(rows["neighbours"])
        adjacency = neighbours.values.reshape(-1, width)
        starts = neighbours.offsets[:-1]
        lengths = neighbours.lengths
        layers = [
            adjacency[(starts[lengths > offset] + offset) // width]
            for offset in range(0, lengths[0], width)
        ]
        return cls(
            rows["id"].to_numpy(),
            vectors,
            rows["host"].to_numpy(),
            Graph(vectors, layers),
            config,
        )

    def to_rows(self) -> pa.Table:
        """Serialize to one row per vector, with its neighbours in all layers concatenated from the bottom up."""
        num_vectors, dimensions = self.vectors.shape
        nodes = np.concatenate([np.arange(len(layer)) for layer in self.graph.layers])
        adjacency = np.vstack(self.graph.layers)[np.argsort(nodes, kind="stable")]
        neighbours = Ragged(
            adjacency.ravel(),
            lengths_to_offsets(np.bincount(nodes)) * adjacency.shape[1],
        ).to_lists()
        vectors = Ragged(
            self.vectors.ravel(), dimensions * np.arange(num_vectors + 1)
        ).to_lists()
        columns = [self.ids, vectors, np.arange(num_vectors), self.hosts, neighbours]
        return pa.table(
            columns, names=["id", "vector", "position", "host", "neighbours"]
        )

    def balls_near(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return candidate (query, host) pairs for the clusters found that may contain a match for the query.

        A query whose candidates fill more than half of the beam may have more, so it is retried with a wider beam.
        """
        min_similarities = (
            np.cos(np.arccos(self.search.threshold) + self.radii) - MARGIN
        )
        pending, pairs = np.arange(len(queries)), []
        while len(pending):
            to_retry = []
            batch_size = max(1, min(BATCH_SIZE, 64 * BATCH_SIZE // beam_width))
            for batch in np.split(pending, range(batch_size, len(pending), batch_size)):
                nodes, similarities = self.graph.search(queries[batch], beam_width)
                is_candidate = similarities >= min_similarities[nodes]
                pairs.append(
                    np.column_stack(
                        [batch[np.nonzero(is_candidate)[0]], nodes[is_candidate]]
                    )
                )
                to_retry.append(batch[2 * is_candidate.sum(axis=1) > beam_width])
            pending = np.concatenate(to_retry)
            beam_width = 4 * beam_width
        return np.vstack(pairs)

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Return the first beam width that reaches the target recall against brute force, and the measured recall.

        Most queries have no match, so a sample of them is supplemented with worst-case probes: vectors from this
        shard, rotated until their similarity to the original is just above the threshold.
        """
        config = self.search
        rng = np.random.default_rng(0)
        probes = _rotate_randomly(
            rng.choice(self.vectors, config.audit_size),
            min(config.threshold + MARGIN, 1),
            rng,
        )
        probes = np.vstack([queries[: config.audit_size], probes])
        ground_truth = [
            self.hosts[self.vectors @ probe >= config.threshold] for probe in probes
        ]
        beam_width = config.beam
        while True:
            probe_indices, found_hosts = self.balls_near(probes, beam_width).T
            recalls = [
                np.isin(hosts, found_hosts[probe_indices == i]).mean()
                for i, hosts in enumerate(ground_truth)
                if len(hosts)
            ]
            recall = float(np.mean(recalls or [1.0]))
            if recall >= config.recall or beam_width >= len(self.ids):
                return beam_width, recall
            beam_width *= 2


def verify_candidate_pairs(
    left: Shard, right: Shard, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare all vectors of each candidate cluster pair (left host, right host) in double precision.

    Returns the match counts of the left vectors and of the right vectors, and the pairs with at least one match.
    """
    threshold = left.search.threshold
    pairs = np.unique(pairs, axis=0)
    left_counts = np.zeros(len(left.ids), np.int64)
    right_counts = np.zeros(len(right.ids), np.int64)
    has_match = np.zeros(len(pairs), bool)
    for group in Ragged(
        np.arange(len(pairs)),
        np.append(np.flatnonzero(mark_run_starts(pairs[:, 0])), len(pairs)),
    ):
        left_host = pairs[group[:1], 0]
        right_hosts = pairs[group, 1]
        left_members = left.balls.take(left_host).values
        right_members = right.balls.take(right_hosts)
        angles = np.arccos(
            (right.vectors[right_hosts] @ left.vectors[left_host[0]]).clip(-1, 1)
        )
        if (
            angles + left.radii[left_host] + right.radii[right_hosts]
            < np.arccos(threshold) - MARGIN
        ).all():
            # All vectors match by the triangle inequality, so large groups of duplicates need no pairwise comparison.
            left_counts[left_members] += len(right_members.values)
            match_counts = np.full(len(right_members.values), len(left_members))
        else:
            right_vectors = right.vectors[right_members.values].T
            match_counts = np.zeros(len(right_members.values), np.int64)
            for batch in np.split(
                left_members, range(BATCH_SIZE, len(left_members), BATCH_SIZE)
            ):
                is_match = left.vectors[batch] @ right_vectors >= threshold
                left_counts[batch] += is_match.sum(axis=1)
                match_counts += is_match.sum(axis=0)
        right_counts[right_members.values] += match_counts
        has_match[group] = right_members.holding(match_counts).reduce() > 0
    return left_counts, right_counts, pairs[has_match]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = _l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return _l2_normalize(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)
