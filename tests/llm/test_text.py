"""Tests that the vectorized text utilities match plain Python implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.batches import bounded_slices
from clickloom.llm.calibration import platt_scaling, sigmoid
from clickloom.llm.components import find_local_roots
from clickloom.llm.ragged import Ragged
from clickloom.llm.text import (
    classify_characters,
    is_ascii_whitespace,
    shingles,
    word_hashes,
)
from tests.llm.corpus import brute_force_components

TEXTS = st.lists(st.none() | st.text("ab\0é日😀 \n", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    text_bytes = Ragged.of_texts(pa.array(["sliced off", *texts], pa.string())[1:])
    shingle_hashes = shingles(
        word_hashes(text_bytes, ~is_ascii_whitespace(text_bytes.values)), width
    )
    pairs = []
    for text, hashes in zip(texts, shingle_hashes, strict=True):
        words = re.findall(r"[^ \n]+", text or "")
        windows = [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs += zip(windows, hashes.tolist(), strict=True)
    assert (
        len(set(pairs))
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@settings(deadline=None, database=None)
@given(st.text())
def test_each_byte_is_assigned_its_character_class(text):
    char_classes = classify_characters(
        np.frombuffer(text.encode(), np.uint8), lambda character: ord(character) % 251
    )
    assert char_classes.tolist() == [
        ord(character) % 251 for character in text for _ in character.encode()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.integers(0, 4))))
def test_ragged_value_counts_and_sums_are_per_row(rows):
    ragged = Ragged.of_lists(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = ragged.tally()
    value_counts = [
        list(zip(values, row_counts))
        for values, row_counts in zip(distinct, distinct.holding(counts))
    ]
    assert value_counts == [sorted(Counter(row).items()) for row in rows]
    assert ragged.reduce().tolist() == [sum(row or []) for row in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_root_is_smallest_node_in_component(edges):
    expected = brute_force_components(
        range(20), lambda u, v: (u, v) in edges or (v, u) in edges
    )
    assert (
        dict(enumerate(find_local_roots(20, *np.array(edges, int).reshape(-1, 2).T)))
        == expected
    )


def test_oversized_row_ends_its_slice():
    assert list(bounded_slices(np.array([4, 4, 50, 1, 0]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000)
    assert np.allclose(
        platt_scaling(raw_scores, rng.random(20_000) < sigmoid(2 * raw_scores - 1)),
        (2, -1),
        atol=0.1,
    )
