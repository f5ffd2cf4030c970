"""Tests that the Jaccard similarity join returns exactly the same groups as a brute-force comparison."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import jaccard
from clickloom.llm.jaccard_index import ShingleOrder, extract_prefixes, skip_scan
from clickloom.llm.ragged import Ragged
from clickloom.llm.shingle_sets import JaccardSimilarity, pairwise_overlaps_via_pivot
from clickloom.workspace import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(1000)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def generate_corpus(rng):
    """Generate edge cases, a large near-duplicate cluster, an edit chain, small groups, boilerplate and very short texts."""
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    chain = itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(rng, text, 1),
        initial=generate_text(rng, 100),
    )
    originals = [generate_text(rng, rng.randint(20, 150)) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("A b", "a\tB", "É b", "é b", "a b c", "word word word"),
        *(apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(120)),
        *chain,
        *(
            apply_random_edits(rng, text, rng.randint(0, 5))
            for text in originals
            for _ in range(3)
        ),
        *(f"{boilerplate} {generate_text(rng, rng.randint(1, 30))}" for _ in range(50)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)),
    ]
    return rng.sample(texts, len(texts))


def expected_groups(texts, width, threshold):
    word_lists = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]

    def is_similar(left, right):
        return sets[left] and len(sets[left] & sets[right]) >= Fraction(
            str(threshold)
        ) * len(sets[left] | sets[right])

    return [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in brute_force_components(range(len(sets)), is_similar).items()
    ]


@pytest.mark.parametrize(
    "width, threshold, block_shingles",
    [(3, 0.9, 5000), (5, 0.8, 1 << 19), (2, 0.5, 5000)],
)
def test_groups_match_brute_force(
    spark, split_hot_keys, width, threshold, block_shingles
):
    texts = generate_corpus(random.Random(width))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        groups = jaccard.similar_groups(
            documents(spark, texts), width, threshold, 10, block_shingles
        )
    assert to_multiset(groups) == to_multiset(expected_groups(texts, width, threshold))


def test_prefix_index_alone_matches_brute_force(spark, monkeypatch):
    # With a single key built from this many hashes, distinct sets almost never share a family key.
    monkeypatch.setattr(jaccard, "FAMILY_KEYS", 1)
    monkeypatch.setattr(jaccard, "KEY_HASHES", 4096)
    texts = generate_corpus(random.Random(9))
    assert to_multiset(
        jaccard.similar_groups(documents(spark, texts), 3, 0.8, 12)
    ) == to_multiset(expected_groups(texts, 3, 0.8))


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    text_10, text_8, text_6 = (
        " ".join(words[: num_shingles + 4]) for num_shingles in (10, 8, 6)
    )
    rows = [
        (1, text_10),
        (1, text_10),
        (2, text_8),
        (3, text_6),
        (3, None),
        (4, None),
        (5, ""),
        (None, text_10),
        (None, text_10),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows).select("text", "doc_id"),
        "count",
        "place",
        "id",
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [
            (1, text_10),
            (3, text_6),
            (4, None),
            (5, ""),
            (None, text_10),
            (None, text_10),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.similar_groups(documents(spark, [])).collect() == []


def test_skip_scan_returns_exactly_the_pairs_within_mutual_size_bounds():
    rng = random.Random(0)
    entries = [
        (rng.randrange(6), rng.randrange(5, 15), rng.randrange(18)) for _ in range(300)
    ]
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    actual = [
        pair
        for left, right in skip_scan(*np.array(entries).T)
        for pair in zip(left, right)
    ]
    pairs = itertools.combinations(enumerate(entries), 2)
    assert sorted(actual) == [
        (i, j)
        for (i, x), (j, y) in pairs
        if x[0] == y[0] and x[1] <= y[2] and y[1] <= x[2]
    ]


def test_short_templated_texts_share_no_posting_lists(spark):
    texts = [f"click here for offer {i}" for i in range(300)]
    similarity = JaccardSimilarity(3, Fraction(9, 10))
    order = ShingleOrder(documents(spark, texts), similarity, bits=12)
    prefix_shingles = extract_prefixes(
        order.sorted_sets(similarity.shingles(pa.array(texts))), similarity
    ).values
    assert len(prefix_shingles) == len(set(prefix_shingles)) == len(texts)


def test_pivot_overlaps_are_exact_for_dissimilar_sets():
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(6000), size))
        for size in (900, 1, 3000, 5990, 6000, 40, 2500)
    ]
    overlaps = pairwise_overlaps_via_pivot(Ragged.of_lists(pa.array(map(sorted, sets))))
    assert overlaps.tolist() == [[len(left & right) for right in sets] for left in sets]
