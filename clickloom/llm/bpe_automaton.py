"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It
starts from a single state with a self-loop for every byte, and adds one gadget per merge ``left + right``, in order:

* wherever ``left`` is followed by ``right``, an arc labelled with the merged token spans both;
* arcs labelled ``left`` are redirected to a new copy of their target state that has no ``right`` arc.

Every word matches exactly one path from the start state, and the labels on that path are its encoding.
"""

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np

from clickloom.llm.ragged import Ragged

START_STATE = 0

# Minimum number of words for vectorized processing, one byte position at a time. Below this, a plain loop is faster.
LOCK_STEP_WORDS = 24


class TokenAutomaton:
    """Transition table and path search for the tokenization DFA.

    All arcs with the same label share a ``target`` state. The table is almost full, so only missing arcs are
    stored: with labels ordered by ``column``, each gadget removes one contiguous range of cells, and ``gap_edges``
    holds the start and end indices of these ranges.
    """

    def __init__(self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]):
        """Compile ``merges`` (left id, right id, merged id), where ``labels[id]`` holds the bytes of each token."""
        self.width = len(labels)
        self.length = np.array([len(label) for label in labels], np.int32)
        self.column, removed_ranges = _assign_token_columns(self.width, merges)

        target = [START_STATE] * self.width
        copied_from = [START_STATE]
        for left, right, merged in merges:
            target[merged] = target[right]
            copied_from.append(target[left])
            target[left] = len(copied_from) - 1
        self.target = np.array(target)
        copied_from = np.array(copied_from)
        self.gap_edges = _missing_arc_boundaries(
            np.unique(self.target), copied_from, removed_ranges, self.width
        )

        # A gadget adds no arc if earlier merges already prevent its two tokens from being adjacent.
        reachable = {token for token, label in enumerate(labels) if len(label) == 1}
        for (left, right, merged), is_noop in zip(
            merges, _find_noop_gadgets(copied_from, removed_ranges)
        ):
            if not is_noop and left in reachable and right in reachable:
                reachable.add(merged)
        self._index_endings({labels[token]: token for token in reachable})

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        cells = (states * self.width + self.column[tokens]).astype(self.gap_edges.dtype)
        return np.searchsorted(self.gap_edges, cells, side="right") & 1 == 0

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids along each word's path. Words must be non-empty."""
        last_tokens = self._longest_endings(words)
        self._choose_arcs(words, last_tokens)

        # Backtrack all paths from their ends at once using pointer doubling. Position -1 means before the word start.
        prev = np.arange(len(last_tokens)) - self.length[last_tokens]
        prev = np.append(
            np.where(prev < np.repeat(words.offsets[:-1], words.lengths), -1, prev), -1
        )
        on_path = np.zeros(len(prev), bool)
        on_path[words.offsets[1:] - 1] = True
        while (reached := prev[on_path]).max(initial=-1) >= 0:
            on_path[reached] = True
            prev = prev[prev]
        return words.holding(last_tokens).where(on_path[:-1])

    def _choose_arcs(self, words: Ragged, last_tokens: np.ndarray) -> None:
        """Shorten the token ending at each byte, in place, until the preceding state has an arc for it."""
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        depth = 0
        while len(starts) >= LOCK_STEP_WORDS:
            positions = starts + depth
            while len(
                positions := positions[self.length[last_tokens[positions]] <= depth]
            ):
                tokens = last_tokens[positions]
                positions = positions[
                    ~self.has_arc(
                        self.target[last_tokens[positions - self.length[tokens]]],
                        tokens,
                    )
                ]
                last_tokens[positions] = self.shorter[last_tokens[positions]]
            depth += 1
            unfinished = starts + depth < ends
            starts = starts[unfinished]
            ends = ends[unfinished]

        tables = (
            last_tokens,
            self.length,
            self.target,
            self.column,
            self.shorter,
            self.gap_edges,
        )
        token_at, length, target, column, shorter, gap_edges = map(memoryview, tables)
        for start, end in zip(starts.tolist(), ends.tolist()):
            for pos in range(start + depth, end):
                while (prev := pos - length[token_at[pos]]) >= start:
                    if (
                        bisect_right(
                            gap_edges,
                            target[token_at[prev]] * self.width + column[token_at[pos]],
                        )
                        % 2
                        == 0
                    ):
                        break
                    token_at[pos] = shorter[token_at[pos]]

    def _index_endings(self, vocab: dict[bytes, int]) -> None:
        """Build a trie of reversed labels and link each token to the longest token that is a proper suffix of it."""
        suffixes = {label[start:] for label in vocab for start in range(len(label))}
        nodes = {b"": -1} | {
            suffix: i
            for i, suffix in enumerate(
                sorted(suffixes, key=lambda s: (len(s), s[::-1]))
            )
        }
        edge_keys, longest_match = [], []
        self.shorter = np.zeros(self.width, np.int32)
        for suffix in list(nodes)[1:]:
            parent = nodes[suffix[1:]]
            edge_keys.append(parent * 256 + suffix[0])
            longest_match.append(
                vocab[suffix] if suffix in vocab else longest_match[parent]
            )
            if suffix in vocab:
                self.shorter[vocab[suffix]] = longest_match[parent]
        self.trie_steps, self.trie_tokens = np.array(edge_keys), np.array(
            longest_match, np.int32
        )

    def _longest_endings(self, words: Ragged) -> np.ndarray:
        """Return the longest token ending at each byte, without crossing word boundaries."""
        positions = np.arange(len(words.values))
        offset_in_word = positions - np.repeat(words.offsets[:-1], words.lengths)
        nodes, depth = words.values.astype(np.int64), 1
        while len(positions := positions[offset_in_word[positions] >= depth]):
            edge_keys = nodes[positions] * 256 + words.values[positions - depth]
            children = np.searchsorted(self.trie_steps, edge_keys)
            has_child = self.trie_steps.take(children, mode="clip") == edge_keys
            positions, depth = positions[has_child], depth + 1
            nodes[positions] = children[has_child]
        return self.trie_tokens[nodes]


def _assign_token_columns(
    vocab_size: int, merges: Sequence[tuple[int, int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's column and, for each state, the column range (start, end) removed by its gadget.

    A state without a ``right`` arc never gains the arcs that later gadgets derive from it. To keep those columns
    contiguous, each token is followed by the tokens that extend it to the right, latest merge first.
    """
    span = [1] * vocab_size
    parent_offset = [0] * vocab_size
    removed_counts = []
    for left, right, merged in reversed(merges):
        parent_offset[merged] = span[left]
        span[left] += span[merged]
        removed_counts.append(span[right])
    root_spans = np.where(np.array(parent_offset) == 0, span, 0)
    column = (np.cumsum(root_spans) - root_spans).tolist()
    for left, _, merged in merges:
        column[merged] = column[left] + parent_offset[merged]
    ranges = [
        (column[right], column[right] + count)
        for (_, right, _), count in zip(merges, reversed(removed_counts))
    ]
    return np.array(column), np.array([(0, 0), *ranges])


def _find_noop_gadgets(
    copied_from: np.ndarray, removed_ranges: np.ndarray
) -> np.ndarray:
    """Return a mask of the gadgets whose source state already had no ``right`` arc."""
    ancestors = copied_from[1:]
    right_columns = removed_ranges[1:, 0]
    is_noop = np.zeros(len(right_columns), bool)
    while (ancestors != START_STATE).any():
        is_noop |= (removed_ranges[ancestors, 0] <= right_columns) & (
            right_columns < removed_ranges[ancestors, 1]
        )
        ancestors = copied_from[ancestors]
    return is_noop


def _missing_arc_boundaries(
    states: np.ndarray, copied_from: np.ndarray, removed_ranges: np.ndarray, width: int
) -> np.ndarray:
    """Return the boundaries of the missing cell ranges: those removed by each state's gadget or by its ancestors'."""
    cell_dtype = np.min_scalar_type(len(copied_from) * width)
    gaps = [np.empty((0, 2), cell_dtype)]
    ancestors = states
    while (is_copy := ancestors != START_STATE).any():
        states = states[is_copy]
        ancestors = ancestors[is_copy]
        gaps.append(
            (states[:, None] * width + removed_ranges[ancestors]).astype(cell_dtype)
        )
        ancestors = copied_from[ancestors]
    boundaries = np.sort(np.concatenate(gaps), axis=0)
    is_outer = np.ones(boundaries.shape, bool)
    is_outer[1:, 0] = is_outer[:-1, 1] = boundaries[1:, 0] > boundaries[:-1, 1]
    return boundaries[is_outer]
