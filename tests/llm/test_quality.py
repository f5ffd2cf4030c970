"""Tests that the quadratic discriminant classifier separates clean from corrupted text and matches the standard formula."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, label int"

# Synthetic corruptions used to generate low-quality texts.
CORRUPTIONS = (
    lambda words: " ".join(word.upper() for word in words),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(words[:3] * (len(words) // 3)),
)


def generate_labelled_texts(count):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(30, 300), rng.choice(["en", "fr"]))
        for _ in range(count)
    ]
    return [
        (rng.choice(CORRUPTIONS)(text.split()), 0) if rng.random() < 0.3 else (text, 1)
        for text in texts
    ]


def fit_and_score(docs, labels, **fit_kwargs):
    features_df = quality.add_text_statistics(docs)
    return quality.score(
        features_df,
        quality.fit(
            features_df,
            create_df(docs.sparkSession, LABEL_SCHEMA, labels),
            **fit_kwargs,
        ),
    )


def test_classifies_held_out_documents(spark):
    texts, labels = zip(*generate_labelled_texts(600))
    scored = (
        fit_and_score(documents(spark, texts), list(enumerate(labels[:400])))
        .where("doc_id >= 400")
        .collect()
    )
    assert np.mean([(row.score >= 0.3) == labels[row.doc_id] for row in scored]) > 0.97


def test_log_densities_match_direct_computation(spark):
    texts, labels = zip(*generate_labelled_texts(120))
    features_df = quality.add_text_statistics(documents(spark, texts))
    model = quality.fit(
        features_df,
        create_df(spark, LABEL_SCHEMA, list(enumerate(labels))),
        pooling=0,
        shrinkage=0.3,
    )
    features = quality.text_statistics(pa.array(texts))
    for label, gaussian in enumerate((model.poor, model.good)):
        class_features = features[np.array(labels) == label]
        covariance = 0.7 * np.cov(class_features.T, bias=True) + np.diag(
            0.3 * features.var(axis=0) + quality.VARIANCE_FLOOR
        )
        deviations = features - class_features.mean(axis=0)
        squared_distances = (
            deviations * np.linalg.solve(covariance, deviations.T).T
        ).sum(axis=1)
        expected = (
            np.log((len(class_features) + 1) / 122)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
        assert gaussian.log_density(features) == pytest.approx(expected, rel=1e-6)


def test_statistics_include_end_of_long_text():
    text = generate_text(random.Random(0), 50_000)
    clean_stats, corrupted_stats = quality.text_statistics(
        pa.array([text, f"{text} $$$"])
    )
    assert (
        corrupted_stats[quality.STATISTICS.index("symbols")]
        > clean_stats[quality.STATISTICS.index("symbols")]
        == 0
    )


def test_edge_case_texts_are_scored_and_duplicates_score_equally(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "Score", "statistics", "label"
    )
    scored = fit_and_score(
        docs, [(0, 0), (3, 1), (3, 1), (4, None), (None, 1), (5, 7), (7, 0), (99, 1)]
    )
    assert scored.columns == [
        "doc_id",
        "text",
        "label",
        "odd.`name",
        "statistics",
        "score",
    ]
    scores = [row.score for row in scored.orderBy("doc_id").collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


@pytest.mark.parametrize("labels, prior", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    scored = fit_and_score(
        documents(spark, ["One text.", "And another one.", "A third."]), labels
    )
    assert [row.score for row in scored.collect()] == pytest.approx([prior] * 3)


def test_empty_input_returns_no_scores(spark):
    assert fit_and_score(documents(spark, []), [(0, 1)]).collect() == []
