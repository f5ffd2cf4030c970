"""Ragged arrays: variable-length rows stored as flat values and offsets, for vectorized processing of a batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from Arrow lists of numbers. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls(
            np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """View Arrow strings as rows of UTF-8 bytes. Null strings become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row to a scalar with ``ufunc``. Empty rows reduce to zero."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def unit_rows(self) -> "Ragged":
        """L2-normalize each row of positive weights."""
        return self.holding(
            self.values
            / np.repeat(np.sqrt(self.holding(self.values**2).reduce()), self.lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each row by a flat boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = mark_run_starts(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct = Ragged(
            sorted_rows.values[run_starts], np.searchsorted(run_starts, self.offsets)
        )
        return distinct, np.diff(run_starts, append=len(is_run_start))

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Unsigned 64-bit hashes are reinterpreted as signed longs for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        """View rows of bytes as Arrow binary values."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
