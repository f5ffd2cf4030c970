"""Vectorized character classification, word splitting and shingling. Words and shingles are 64-bit hashes."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from clickloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def ascii_lower(texts: Ragged) -> Ragged:
    """Lower-case ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return texts.holding(texts.values + is_upper.view(np.uint8) * np.uint8(32))


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of every byte of UTF-8 text. ``classify`` is called once per distinct character."""
    ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    encoded_chars = pa.array(
        _load_uint64(_eight_byte_view(data), lead_idx, widths)
    ).dictionary_encode()
    decoded_chars = (
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in encoded_chars.dictionary.to_pylist()
    )
    multibyte_classes = np.fromiter(map(classify, decoded_chars), np.uint8)[
        encoded_chars.indices.to_numpy()
    ]
    for byte_offset in range(widths.max(initial=0)):
        char_classes.put(
            lead_idx + np.minimum(byte_offset, widths - 1),
            multibyte_classes,
            mode="clip",
        )
    return char_classes


def find_spans(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Find the runs of bytes where ``mask`` is true. Returns their start offsets, one row per text, and their lengths."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(mask & ~is_continuation[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def span_hashes(texts: Ragged, starts: Ragged, lengths: np.ndarray) -> Ragged:
    """Hash the full contents of each span in 8-byte chunks."""
    view = _eight_byte_view(texts.values)
    hashes = mix64(
        _load_uint64(view, starts.values, lengths)
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = _load_uint64(
        view, starts.values[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
    )
    return starts.holding(hashes)


def span_prefixes(
    texts: Ragged, starts: Ragged, lengths: np.ndarray, prefix_sizes: Sequence[int]
) -> list[np.ndarray]:
    """For each prefix size (at most 8 bytes), return every span's prefix as an integer, or 0 if the span is shorter."""
    leading_bytes = _eight_byte_view(texts.values)[starts.values]
    return [
        (leading_bytes & LOW_BYTE_MASKS[size]) * (lengths >= size)
        for size in prefix_sizes
    ]


def word_hashes(texts: Ragged, mask: np.ndarray) -> Ragged:
    """Hash each run of bytes where ``mask`` is true, preserving order."""
    return span_hashes(texts, *find_spans(texts, mask))


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    windows = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += padded[shift : shift + len(windows)]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    return Ragged(
        mix64(windows[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def minhash_band_keys(hashes: Ragged, bands: int, band_size: int) -> Ragged:
    """Return the MinHash LSH band keys of each row, using one-permutation hashing. Empty bands produce no key.

    Two rows with Jaccard similarity ``s`` collide on a given band with a probability of about ``s ** band_size``.
    """
    num_bins = bands * band_size
    empty_sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(hashes) * num_bins, empty_sentinel, np.uint64)
    np.minimum.at(
        min_hashes,
        hashes.owners() * num_bins + hashes.values.astype(np.uint16) % num_bins,
        hashes.values,
    )
    min_hashes = min_hashes.reshape(-1, band_size)
    keys = Ragged(mix64(min_hashes).sum(axis=1), bands * np.arange(len(hashes) + 1))
    return keys.where((min_hashes != empty_sentinel).any(axis=1))


def _eight_byte_view(data: np.ndarray) -> np.ndarray:
    """Return a strided view whose element ``i`` is the little-endian uint64 starting at byte ``i``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _load_uint64(
    view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
