"""Tests for exact nearest-neighbour search and kNN toxicity classification of held-out texts."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import toxicity
from clickloom.llm.block_max import BlockMaxIndex
from clickloom.llm.ragged import Ragged
from clickloom.llm.toxic_terms import count_terms, tf_idf, extract_words_and_prefixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABEL_SCHEMA = "doc_id bigint, label int"
TRAIN_SIZE = 700

# Synthetic insults, and a synthetic toxic text used to generate many near-duplicates.
INSULTS = ["blorp", "snarkface", "grumbo", "zwölp"]
LONG_TOXIC_TEXT = "blorp grumbo " + " ".join(
    f"harmless{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(200)
)


def generate_labelled_texts():
    rng = random.Random(0)
    rows = [(f"{LONG_TOXIC_TEXT} {generate_text(rng, 1)}", 1) for _ in range(100)]
    for _ in range(800):
        insults = (
            rng.choices(INSULTS, k=rng.randint(1, 3)) if rng.random() < 0.2 else []
        )
        rows.append(
            (
                " ".join([generate_text(rng, rng.randint(20, 200)), *insults]),
                int(bool(insults)),
            )
        )
    return zip(*rows)


TEXTS, TRUTH = generate_labelled_texts()


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *enumerate(TRUTH[:TRAIN_SIZE]),
        (150, TRUTH[150]),
        (TRAIN_SIZE, None),
        (None, 1),
        (10**6, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, TEXTS), "label", "terms")
    return toxicity.fit(
        docs_df.union(docs_df.where("doc_id = 160")),
        create_df(spark, LABEL_SCHEMA, labels),
    )


def test_held_out_scores_match_labels_and_cite_training_examples(spark, model):
    rows = toxicity.score(
        documents(spark, TEXTS).where(f"doc_id >= {TRAIN_SIZE}"), model
    ).collect()
    assert all((row.score >= 0.5) == TRUTH[row.doc_id] for row in rows)
    assert np.mean([row.score for row in rows]) == pytest.approx(
        np.mean(TRUTH[TRAIN_SIZE:]), abs=0.02
    )
    evidence = [example for row in rows for example in row.evidence]
    assert evidence and all(
        example.doc_id < TRAIN_SIZE and example.toxic == TRUTH[example.doc_id]
        for example in evidence
    )


def test_benign_words_in_near_duplicate_toxic_texts_score_low(model):
    assert (
        model.judge(pa.array([LONG_TOXIC_TEXT.removeprefix("blorp grumbo ")]))[0] < 0.1
    )


def test_edge_case_texts_score_low_and_trailing_insult_is_detected(spark, model):
    texts = [*EDGE_CASE_TEXTS, *["word " * 100_000 + "ZWÖLP!"] * 2]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "Evidence", "accepted"
    )
    *edge_case_rows, toxic_row, duplicate_row = (
        row for _, row in sorted(collect_by_id(toxicity.score(docs_df, model)).items())
    )
    assert all(0 < row.score < 0.1 and row.evidence == [] for row in edge_case_rows)
    assert toxic_row.score > 0.9 and toxic_row[1:] == duplicate_row[1:]
    assert to_multiset(toxicity.drop_toxic(docs_df, model)) == to_multiset(
        docs_df.where(f"doc_id < {len(EDGE_CASE_TEXTS)}")
    )


def test_detects_unseen_inflections_of_insult(spark):
    rng = random.Random(1)
    # "grumbo" is a synthetic insult, and no two texts use the same inflection of it.
    inflections = [
        f"grumbo{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnrs"
    ]
    texts = [
        *(f"{generate_text(rng, 80)} {word}" for word in inflections[:20]),
        *(generate_text(rng, 80) for _ in range(150)),
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n < 20)) for n in range(len(texts))]
    )
    held_out = [
        *(f"{generate_text(rng, 80)} {word}" for word in inflections[20:]),
        *(generate_text(rng, 80) for _ in range(10)),
    ]
    scores, _ = toxicity.fit(documents(spark, texts), labels_df).judge(
        pa.array(held_out)
    )
    assert (scores >= 0.5).tolist() == [True] * 10 + [False] * 10


def test_benign_word_sharing_prefix_with_insult_is_not_flagged(spark):
    rng = random.Random(3)
    # The insult "grumbo" and the benign word "grumpet" are both synthetic.
    texts = [
        f"{generate_text(rng, 80)} {word}"
        for word in ["grumbo"] * 60 + ["grumpet"] * 8 + [""] * 200
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n < 60)) for n in range(len(texts))]
    )
    held_out = generate_text(rng, 80)
    scores, _ = toxicity.fit(documents(spark, texts), labels_df).judge(
        pa.array([f"{held_out} grumbo", f"{held_out} grumpet"])
    )
    assert scores[0] >= 0.5 > scores[1]


def test_tf_idf_vector_includes_word_prefixes_and_log_length():
    vocabulary = extract_words_and_prefixes(pa.array(["snarkface"]))[1].ravel()
    terms, counts = count_terms(pa.array(["Snarkface, a snarky snare"]), vocabulary)
    assert (terms.values.tolist(), counts.tolist()) == (
        [0, 1, 2, 3, 4, 5],
        [3, 2, 1, 1, 1, 4],
    )
    weights = np.array([6, 4, 2, 2, 2, 1 + np.log(5)])
    assert tf_idf(terms, counts, np.full(6, 2.0)) == pytest.approx(
        weights / np.linalg.norm(weights)
    )


def test_learns_low_resource_language_insult_from_three_examples(spark):
    rng = random.Random(2)
    toxic_texts = [
        *(f"{generate_text(rng, 80)} blorp" for _ in range(60)),
        *(f"{generate_text(rng, 80, 'fr')} zwölp" for _ in range(3)),
    ]
    texts = toxic_texts + [
        generate_text(rng, 80, language) for language in ["en"] * 200 + ["fr"] * 30
    ]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    held_out = generate_text(rng, 80, "fr")
    scores, _ = toxicity.fit(documents(spark, texts), labels_df).judge(
        pa.array([f"Zwölp! {held_out}", held_out])
    )
    assert scores[0] >= 0.5 > scores[1]


def test_learns_all_insults_in_large_vocabulary(spark):
    rng = random.Random(4)
    # Synthetic insults, each yielding five terms (the word and its prefixes).
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(500)]
    texts = [
        *(" ".join(rng.sample(insults, 40)) for _ in range(400)),
        *(generate_text(rng, 40) for _ in range(400)),
    ]
    model = toxicity.fit(
        documents(spark, texts),
        create_df(spark, LABEL_SCHEMA, [(n, int(n < 400)) for n in range(800)]),
    )
    assert (model.judge(pa.array(insults))[0] >= 0.5).sum() == 500


def test_iteratively_learns_progressively_rarer_insults(spark):
    # Synthetic insults. Each becomes significant only after all the more frequent ones are accounted for.
    insult_counts = {"zub": 81, "vok": 27, "gax": 9, "wib": 3}
    words = [
        insult for insult, count in insult_counts.items() for _ in range(count)
    ] + ["tea"] * 4
    texts = [
        f"{word} {chr(97 + n // 26)}{chr(97 + n % 26)}" for n, word in enumerate(words)
    ]
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(word in insult_counts)) for n, word in enumerate(words)],
    )
    scores, _ = toxicity.fit(documents(spark, texts), labels_df).judge(
        pa.array([f"{word} zz" for word in [*insult_counts, "tea"]])
    )
    assert (scores > 0.5).tolist() == [True] * 4 + [False]


@pytest.mark.parametrize("texts", [[], ["blorp", None]])
def test_scores_are_zero_without_toxic_training_examples(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = toxicity.score(
        docs_df, toxicity.fit(docs_df, create_df(spark, LABEL_SCHEMA, [(0, 0)]))
    )
    assert [row.score for row in scored_df.collect()] == [0] * len(texts)


@pytest.mark.parametrize("vocabulary", [4, 60])
def test_block_max_index_matches_brute_force_including_ties(vocabulary):
    rng = np.random.default_rng(vocabulary)
    indexed, queries = (
        rng.integers(1, 4, (n, vocabulary)) * (rng.random((n, vocabulary)) < 0.1)
        for n in (900, 80)
    )

    def to_sparse(dense):
        return Ragged.of_lists(pa.array([np.flatnonzero(row) for row in dense])), dense[
            dense > 0
        ].astype(float)

    indices, scores = BlockMaxIndex(*to_sparse(indexed)).nearest(*to_sparse(queries), 7)
    dot_products = queries @ indexed.T
    top_indices = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    assert np.array_equal(scores, np.take_along_axis(dot_products, top_indices, 1))
    assert np.array_equal(indices, np.where(scores > 0, top_indices, -1))
