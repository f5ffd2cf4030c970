"""Exact top-k search over sparse vectors with a block-max inverted index.

The indexed rows are split into blocks, and each term's posting list records its maximum weight per block. This
gives an upper bound on the score of any row in a block. A query visits blocks in descending order of upper bound
and stops at the first that cannot improve its top k (Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval
with Block-Max Pruning", 2024).
"""

import numpy as np

from clickloom.llm.batches import bounded_slices
from clickloom.llm.ragged import Ragged, mark_run_starts, concat_ranges

BLOCK_ROWS = 64

# Round scores so that sums differing only in summation order compare equal.
DIGITS = 12

# Limits the number of cells (queries times blocks, or postings) held in memory at once.
MAX_WORK_CELLS = 1 << 21


class BlockMaxIndex:
    """Inverted index over rows with positive weights. A *run* is the part of a posting list within one block."""

    def __init__(self, terms: Ragged, weights: np.ndarray):
        self.blocks = len(terms) // BLOCK_ROWS + 1
        term_order = np.argsort(terms.values, kind="stable")
        self.rows = terms.owners()[term_order]
        self.weights = weights[term_order]
        cells = (
            terms.values[term_order].astype(np.int64) * self.blocks
            + self.rows // BLOCK_ROWS
        )
        run_starts = np.flatnonzero(mark_run_starts(cells))
        self.run_cells = cells[run_starts]
        self.run_offsets = np.append(run_starts, len(cells))
        self.run_maxima = np.maximum.reduceat(self.weights, run_starts)

    def nearest(
        self, terms: Ragged, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by dot product for each query, in descending order, and their scores.

        Ties are broken by lowest row index. Rows that share no term with the query are excluded, and results are
        padded with row -1 and score 0.0.
        """
        rows = np.full((len(terms), k), -1)
        scores = np.zeros((len(terms), k))
        non_empty = np.flatnonzero(terms.lengths)
        for batch in bounded_slices(
            terms.lengths[non_empty] * max(self.blocks, BLOCK_ROWS), MAX_WORK_CELLS
        ):
            queries = non_empty[batch]
            results = self._search(
                terms.take(queries), terms.holding(weights).take(queries), k
            )
            rows[queries], scores[queries] = results
        return rows, scores

    def _search(
        self, terms: Ragged, weights: Ragged, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        term_keys = terms.holding(terms.values.astype(np.int64) * self.blocks)
        upper_bounds = self._bounds(term_keys, weights)
        rows = np.full((len(terms), k), -1)
        scores = np.zeros((len(terms), k))
        active = np.arange(len(terms))
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            blocks = next_blocks[active]
            bound = upper_bounds[active, blocks]
            threshold = scores[active, -1]
            can_improve = (bound > threshold) | (
                (bound == threshold) & (blocks * BLOCK_ROWS < rows[active, -1])
            )
            active = active[can_improve]
            blocks = blocks[can_improve]
            if not len(active):
                break
            merged_rows = np.hstack(
                [rows[active], blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)]
            )
            merged_scores = np.hstack(
                [
                    scores[active],
                    self._products(
                        term_keys.take(active), weights.take(active), blocks
                    ),
                ]
            )
            top_k = np.lexsort((merged_rows, -merged_scores))[:, :k]
            rows[active], scores[active] = (
                np.take_along_axis(arr, top_k, 1)
                for arr in (merged_rows, merged_scores)
            )
        return rows, scores

    def _bounds(self, term_keys: Ragged, weights: Ragged) -> np.ndarray:
        """Compute the upper bound on each query's score in each block."""
        starts, ends = np.searchsorted(
            self.run_cells, [term_keys.values, term_keys.values + self.blocks]
        )
        runs = concat_ranges(starts, ends - starts)
        return _accumulate_scores(
            weights,
            ends - starts,
            self.run_cells[runs] % self.blocks,
            self.run_maxima[runs],
            self.blocks,
        )

    def _products(
        self, term_keys: Ragged, weights: Ragged, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot products of each query with the rows in its block."""
        cells = term_keys.values + np.repeat(blocks, term_keys.lengths)
        starts, ends = self.run_offsets[
            np.searchsorted(self.run_cells, [cells, cells + 1])
        ]
        postings = concat_ranges(starts, ends - starts)
        return _accumulate_scores(
            weights,
            ends - starts,
            self.rows[postings] % BLOCK_ROWS,
            self.weights[postings],
            BLOCK_ROWS,
        )


def _accumulate_scores(
    weights: Ragged,
    repeats: np.ndarray,
    columns: np.ndarray,
    factors: np.ndarray,
    width: int,
) -> np.ndarray:
    """Multiply each query weight by its ``repeats`` factors and sum the products by query and column."""
    cells = np.repeat(weights.owners(), repeats) * width + columns
    totals = np.bincount(
        cells, np.repeat(weights.values, repeats) * factors, len(weights) * width
    )
    return totals.reshape(-1, width).round(DIGITS)
