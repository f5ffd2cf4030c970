"""Tests for training the language identifier and classifying texts within their language family."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import language, svm
from clickloom.llm.ragged import Ragged
from clickloom.llm.sampling import stratified_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, rng.randint(8, 60), lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * rows_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (-1, None, "en"),
        (-2, "123", "de"),
        (-3, "unlabelled", None),
        (None, "without id", "xx"),
    ]
    return language.fit(
        create_df(
            spark, LABELLED_SCHEMA, (generate_labelled_rows(0, 80) + invalid_rows) * 2
        ),
        per_language=60,
    )


def test_predicts_language_and_family_of_held_out_texts(spark, model):
    assert {
        family: list(classifier.classes) for family, classifier in model.within.items()
    } == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "ja": ["ja"],
    }
    rows = language.identify(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_rows(1, 40)), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
        and np.mean([row.score for row in rows]) > 0.8
    )
    assert all(row.lang_pred in model.within[row.family].classes for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "1 " * 100_000 + generate_text(random.Random(2), 30, "es"),
    ]
    predictions = collect_by_id(
        language.identify(
            with_conflicting_columns(documents(spark, texts * 2), "SCORE", "family"),
            model,
        )
    )
    for doc_id, text in enumerate(texts):
        row = predictions[doc_id]
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[-3:] == ("und", 0, "und")
        )
        assert row[1:] == predictions[doc_id + len(texts)][1:]
    assert predictions[len(texts) - 1].lang_pred == "es"


def test_filter_returns_rows_in_requested_languages_unchanged(spark, model):
    texts = [
        None,
        "42",
        generate_text(random.Random(3), 40, "de"),
        generate_text(random.Random(3), 40, "fr"),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "accepted", "score")
    assert to_multiset(language.filter_by_language(docs, model)) == to_multiset(
        docs.where("doc_id >= 2")
    )
    assert to_multiset(
        language.filter_by_language(docs, model, wanted={"fr"})
    ) == to_multiset(docs.where("doc_id = 3"))


def test_model_fit_on_empty_input_predicts_undetermined(spark, model):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    assert language.identify(empty_df, model).collect() == []
    assert (
        language.identify(documents(spark, ["text"]), language.fit(empty_df))
        .first()
        .lang_pred
        == "und"
    )


def test_tie_resolves_to_first_language():
    classifier = language.OneVsOneClassifier(["de", "en"], [np.zeros(4)])
    assert [
        list(output) for output in classifier.decide(Ragged.of_lists(pa.array([[1]])))
    ] == [["de"], [0.5]]


def test_svm_weights_discriminative_features():
    features = Ragged.of_lists(pa.array([[0, 2], [1, 2]] * 20))
    positive_weight, negative_weight, shared_weight = svm.train(
        features, np.array([True, False] * 20), dimensions=3, cost=10
    )
    assert (
        positive_weight > 0 > negative_weight
        and abs(shared_weight) < 0.1 * positive_weight
    )


def test_stratified_sample_caps_rows_per_class(spark):
    labels = create_df(
        spark,
        "doc_id bigint, label string",
        [(n, "rare" if n < 4 else "common") for n in range(1004)],
    )
    sample, sampling_rates = stratified_sample(
        documents(spark, ["text"] * 1004), labels, per_class=10
    )
    assert to_multiset(sample, "label") == {
        ("rare",): 4,
        ("common",): 10,
    } and sampling_rates == {"rare": 1, "common": 0.01}
