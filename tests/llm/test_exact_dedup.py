"""Tests that exact deduplication returns the same groups regardless of how many digests are heavy hitters."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickloom.llm import exact_dedup
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a\r\n\v\f b",
    "a b ",
    " a b",
    "a\xa0b",
    "A b",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *WHITESPACE_VARIANTS,
    *["Page not found"] * 150,
    *(f"text {n // 2}" for n in range(200)),
]
ROWS = [
    *enumerate(random.Random(0).sample(TEXTS, len(TEXTS))),
    (None, "a b"),
    (None, "alone"),
    *[(-1, "text 7")] * 2,
]


def expected_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[
            hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    return {
        digest: (min(set(ids) - {None}, default=None), ids)
        for digest, ids in groups.items()
    }


@pytest.mark.parametrize("counters", [1, 8, 1000])
def test_groups_match_python_reference(spark, counters):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, ROWS).repartition(3),
        "digest",
        "winner",
        "Place",
        "kept",
    )
    groups = expected_groups()
    expected = [
        (doc_id, min_id, len(ids), doc_id == min_id, digest)
        for digest, (min_id, ids) in groups.items()
        for doc_id in ids
    ]
    assert to_multiset(exact_dedup.duplicate_groups(docs, counters)) == to_multiset(
        expected
    )

    deduped_df = exact_dedup.drop_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "digest", "winner") == to_multiset(
        [(min_id, "mine", "mine") for min_id, _ in groups.values()]
    )


def test_finds_heavy_hitter_with_exact_count(spark):
    digests = documents(spark, TEXTS).select(
        "doc_id", col("text").cast("binary").alias("digest")
    )
    heavy_hitters = exact_dedup.find_heavy_hitters(digests, counters=3).collect()
    assert (
        len(heavy_hitters) <= 3
        and (b"Page not found", TEXTS.index("Page not found"), 150) in heavy_hitters
    )


def test_misra_gries_undercount_is_bounded():
    stream = np.random.default_rng(0).zipf(1.3, 30_000)
    summary = dict(zip(*exact_dedup.misra_gries(np.split(stream, 60), counters=20)))
    assert len(summary) <= 20
    assert all(
        0 <= count - summary.get(key, 0) <= len(stream) / 21
        for key, count in Counter(stream).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.duplicate_groups(documents(spark, [])).collect() == []
    assert exact_dedup.drop_duplicates(documents(spark, [])).collect() == []
