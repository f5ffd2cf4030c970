"""Word shingle sets for documents, and exact pairwise overlaps among a bounded number of such sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from clickloom.llm.ragged import Ragged
from clickloom.llm.text import ascii_lower, is_ascii_whitespace, shingles, word_hashes

EDIT_COLUMNS = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match sets of ``width``-word shingles at a Jaccard similarity of at least ``threshold``, in integer arithmetic."""

    width: int
    threshold: Fraction

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and at most 1"
            )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Lower-case ASCII letters, split on ASCII whitespace, and hash the word shingles."""
        data = ascii_lower(Ragged.of_texts(texts))
        return shingles(
            word_hashes(data, ~is_ascii_whitespace(data.values)), self.width
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs with another set to meet the threshold."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def links(self, overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Convert a square overlap matrix to a boolean adjacency matrix of the pairs that meet the threshold."""
        return self.threshold.denominator * overlaps >= self.threshold.numerator * (
            sizes[:, None] + sizes - overlaps
        )


def pairwise_overlaps_via_pivot(sets: Ragged) -> np.ndarray:
    """Return the intersection size of every pair of sorted sets, without intersecting each pair.

    Only the first set, the pivot, is intersected with the others. Every other set differs from it by a few *edits*
    (elements added or removed), so its overlaps can be derived from the pivot's overlaps and those edits:

        overlap(x, y) = overlap(pivot, y) - removals of x + edits that x and y have in common
    """
    pivot = sets.values[: sets.offsets[1]]
    set_ids = sets.owners()
    pivot_idx = np.searchsorted(pivot, sets.values)
    in_pivot = pivot.take(pivot_idx, mode="clip") == sets.values
    is_removed = np.ones((len(sets), len(pivot)), bool)
    is_removed[set_ids[in_pivot], pivot_idx[in_pivot]] = False
    removal_counts = is_removed.sum(axis=1)
    overlaps = (len(pivot) - removal_counts) - removal_counts[:, None]

    removal_set_ids, removed_idx = np.nonzero(is_removed)
    edits = np.concatenate([sets.values[~in_pivot], pivot[removed_idx]])
    _, edit_ids, edit_counts = np.unique(edits, return_inverse=True, return_counts=True)
    is_shared = edit_counts[edit_ids] > 1
    edit_set_ids = np.concatenate([set_ids[~in_pivot], removal_set_ids])[is_shared]
    chunk_ids, columns = np.divmod(
        (np.cumsum(edit_counts > 1) - 1)[edit_ids[is_shared]], EDIT_COLUMNS
    )
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        has_edit = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        has_edit[edit_set_ids[in_chunk], columns[in_chunk]] = 1
        overlaps += (has_edit @ has_edit.T).astype(np.int64)
    np.fill_diagonal(overlaps, sets.lengths)
    return overlaps
