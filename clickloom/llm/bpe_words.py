r"""Vectorized pre-tokenization for byte-level BPE. Splits a whole batch at the same positions as the standard regex:

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import unicodedata
from collections.abc import Collection
from itertools import pairwise

import numpy as np

from clickloom.llm.ragged import Ragged, mark_run_starts, concat_ranges
from clickloom.llm.text import classify_characters

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a separate word with a leading apostrophe, and control characters treated as whitespace.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
SPACE_CONTROLS = "\t\n\v\f\r\x85"


def word_offsets(texts: Ragged, special_tokens: Collection[bytes]) -> np.ndarray:
    """Return the starting byte offset of each word, plus the final end offset. Each special token is one word."""
    data = texts.values
    special_starts, special_ends = _find_special_tokens(texts, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[np.concatenate([texts.offsets, special_starts, special_ends])] = (
        True
    )
    char_classes = classify_characters(data, _classify_character)
    boundaries = hard_boundaries.copy()
    boundaries[:-1] |= mark_run_starts(char_classes)

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    is_space = char_classes == SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
    is_prefix_space = precedes_word & (data[:-1] == ord(" "))
    boundaries[:-2] |= is_prefix_space
    boundaries[1:-1] &= ~is_prefix_space
    standalone_spaces = np.flatnonzero(precedes_word ^ is_prefix_space)
    while (is_continuation_byte := data[standalone_spaces] & 0xC0 == 0x80).any():
        standalone_spaces -= is_continuation_byte
    boundaries[standalone_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True

    boundaries[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    return np.flatnonzero(boundaries)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cn":
        return _classify_unassigned_character(character)
    return (
        SPACE
        if character in SPACE_CONTROLS
        else {"L": LETTER, "N": NUMBER, "Z": SPACE}.get(category[0], OTHER)
    )


def _classify_unassigned_character(character: str) -> int:
    """Classify a character using ``tokenizers``, which may support a newer Unicode version than Python."""
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            kind
            for kind, probe in ((LETTER, "a"), (NUMBER, "1"))
            if len(split(probe + character)) == 1
        ),
        OTHER,
    )


def _find_special_tokens(
    texts: Ragged, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching."""
    data, spans = texts.values.tobytes(), []
    if any(token in data for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(texts.offsets.tolist()):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T
