"""Language identification by hierarchical classification.

A text is first classified into a language family. One-vs-one linear SVMs then choose among that family's languages,
so closely related languages are separated by classifiers trained only on them.
The SVMs are trained in parallel, one per task. Model size depends only on the number of languages.
"""

import unicodedata
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from clickloom.llm import svm
from clickloom.llm.batches import (
    add_computed_columns,
    repartition_and_group,
    filter_by_predicate,
)
from clickloom.llm.calibration import sigmoid
from clickloom.llm.ragged import Ragged
from clickloom.llm.sampling import stratified_sample
from clickloom.llm.text import classify_characters

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. Any unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

FEATURE_BITS = 16
FIBONACCI_MULTIPLIER = np.uint32(2654435769)
OTHER, MARK, LETTER = range(3)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one SVM per pair of ``classes``, stored in ``combinations`` order."""

    classes: Sequence[str]
    machines: Sequence[np.ndarray]

    def decide(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and its probability, using pairwise coupling (Price et al., 1995)."""
        odds_against = np.zeros((len(self.classes), len(features)))
        for (first, second), weights in zip(
            combinations(range(len(self.classes)), 2), self.machines, strict=True
        ):
            pair_prob = sigmoid(svm.margins(features, weights)).clip(1e-12, 1 - 1e-12)
            odds_against[first] += (1 - pair_prob) / pair_prob
            odds_against[second] += pair_prob / (1 - pair_prob)
        class_probs = 1 / (1 + odds_against)
        return np.array(self.classes, object)[
            class_probs.argmax(axis=0)
        ], class_probs.max(axis=0) / class_probs.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A top-level family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, confidence score and language family."""
        features, has_letter = letter_trigrams(texts)
        (languages, families), scores = np.full(
            (2, len(texts)), UNDETERMINED, object
        ), np.zeros(len(texts))
        if self.within:
            families, scores = self.families.decide(features)
            families[~has_letter], scores[~has_letter] = UNDETERMINED, 0
        for family, classifier in self.within.items():
            rows = np.flatnonzero(has_letter & (families == family))
            languages[rows], language_probs = classifier.decide(features.take(rows))
            scores[rows] *= language_probs
        return languages, scores, families


def fit(
    docs: DataFrame,
    per_language: int = 2000,
    cost: float = 10.0,
    families: Mapping[str, Collection[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``per_language`` documents per language.

    Documents without a ``doc_id``, a ``lang`` or any letters are ignored, and duplicate texts count once.
    """
    sample, sampled_languages = stratified_sample(
        docs, docs.select("doc_id", col("lang").alias("label")), per_language
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(sampled_languages):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    svm_weights = iter(_train_pairwise_svms(sample, class_pairs, cost))
    family_clf, *language_clfs = (
        OneVsOneClassifier(
            list(class_map), [next(svm_weights) for _ in combinations(class_map, 2)]
        )
        for class_map in class_maps
    )
    return LanguageModel(family_clf, dict(zip(languages_by_family, language_clfs)))


def identify(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Classify each full text, adding or replacing the ``lang_pred``, ``score`` (0 to 1) and ``family`` columns.

    Null texts and texts without letters get ``und`` and a score of 0, as does every text if the model has no trained
    languages. Ties go to the language that sorts first.
    """
    return add_computed_columns(
        docs,
        text,
        model.identify,
        "lang_pred string, score double, family string",
        keep,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the documents, unchanged, scoring at least ``min_score`` in a ``wanted`` language (default: any known)."""

    def passes_filter(texts: pa.Array) -> np.ndarray:
        languages, scores, _ = model.identify(texts)
        is_wanted = (
            languages != UNDETERMINED
            if wanted is None
            else np.isin(languages, list(wanted))
        )
        return is_wanted & (scores >= min_score)

    return filter_by_predicate(docs, "text", passes_filter)


def letter_trigrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct hashed byte trigrams within lowercased words, and whether it contains a letter."""
    text_bytes = Ragged.of_texts(pc.utf8_lower(texts))
    char_classes = classify_characters(text_bytes.values, _classify_character)
    in_word = char_classes != OTHER
    word_bytes = text_bytes.values * in_word
    prev_bytes = np.roll(word_bytes, 1)
    next_bytes = np.roll(word_bytes, -1)
    is_nonempty = text_bytes.lengths > 0
    prev_bytes[text_bytes.offsets[:-1][is_nonempty]] = next_bytes[
        text_bytes.offsets[1:][is_nonempty] - 1
    ] = 0
    trigrams = (
        prev_bytes.astype(np.uint32) << 16
        | word_bytes.astype(np.uint32) << 8
        | next_bytes
    )
    hashes = (trigrams * FIBONACCI_MULTIPLIER >> 32 - FEATURE_BITS).view(np.int32)
    return (
        text_bytes.holding(hashes).where(in_word).tally()[0],
        text_bytes.holding(char_classes).reduce(np.maximum) == LETTER,
    )


def _classify_character(character: str) -> int:
    return {"L": LETTER, "M": MARK}.get(unicodedata.category(character)[0], OTHER)


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]], cost: float
) -> list[np.ndarray]:
    """Train one binary SVM per class pair, separating the first group of languages from the second."""
    pair_labels = [
        (label, pair_id, side is pair[0])
        for pair_id, pair in enumerate(class_pairs)
        for side in pair
        for label in side
    ]
    pair_labels = pa.array(
        pair_labels,
        pa.struct({"label": pa.string(), "duel": pa.int32(), "is_first": pa.bool_()}),
    )
    pair_labels = sample.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pair_labels)
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [letter_trigrams(texts)[0].to_lists()]

    def train_svm(examples: pa.Table) -> pa.Table:
        unique_examples = examples.take(
            np.unique(examples["draw"], return_index=True)[1]
        )
        features = Ragged.of_lists(unique_examples["features"])
        is_positive = unique_examples["is_first"].to_numpy()
        weights = svm.train(features, is_positive, 1 << FEATURE_BITS, cost)
        return pa.table({"duel": examples["duel"][:1], "weights": [weights]})

    examples = (
        add_computed_columns(
            sample, "text", extract_features, "features array<int>", keep=["label"]
        )
        .where(size("features") > 0)
        .withColumn("draw", xxhash64("label", "features"))
        .join(broadcast(pair_labels), "label")
    )
    examples_by_pair = repartition_and_group(examples, ["duel"], len(class_pairs))
    trained = examples_by_pair.applyInArrow(
        train_svm, "duel int, weights array<float>"
    ).toArrow()
    weights_by_pair = dict(
        zip(trained["duel"].to_pylist(), Ragged.of_lists(trained["weights"]))
    )
    return [
        weights_by_pair.get(pair_id, np.zeros(1 << FEATURE_BITS, np.float32))
        for pair_id in range(len(class_pairs))
    ]
