"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

High-quality text has low variance in word length, punctuation and repetition, while low-quality text deviates in
many directions. Each class is therefore modelled by its own Gaussian over these features, and a document's score
is derived from the difference between the two log densities.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from clickloom.llm.batches import add_computed_columns
from clickloom.llm.calibration import sigmoid
from clickloom.llm.ragged import Ragged
from clickloom.llm.text import (
    ascii_lower,
    classify_characters,
    shingles,
    span_hashes,
    find_spans,
    word_hashes,
)

STATISTICS = (
    "words",
    "word_length",
    "vocabulary_growth",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "commonest_word",
    "repeated_trigrams",
    "lines",
    "repeated_lines",
)

SPACE, LETTER, CAPITAL, DIGIT, STOP, SYMBOL = KINDS = range(6)

# Full stops and commas, in their Latin, Arabic, Devanagari and East Asian forms.
STOP_PUNCTUATION = ".,،۔।。、，"

# Smoothing term added to the denominator of every ratio, so that very short texts do not produce extreme values.
DAMPING = 10
VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the covariance's inverse Cholesky factor, precomputed for all tasks."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log density, omitting the constant common to all classes."""
        squared_distances = (((features - self.mean) @ self.whitener.T) ** 2).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.whitener.diagonal()).sum()
            - squared_distances / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussians for label 0 (poor) and label 1 (good)."""

    poor: Gaussian
    good: Gaussian


def add_text_statistics(
    docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add or replace ``statistics``, the ``STATISTICS`` features of each full text. Null text is treated as empty."""

    def compute_statistics(texts: pa.Array) -> list[pa.Array]:
        return [
            Ragged(
                text_statistics(texts).ravel(),
                len(STATISTICS) * np.arange(len(texts) + 1),
            ).to_lists()
        ]

    return add_computed_columns(
        docs, text_col, compute_statistics, "statistics array<double>", keep
    )


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.02,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit on the documents in ``features_df`` that ``labels`` (``doc_id``, ``label``) marks as 0 (poor) or 1 (good).

    Each class covariance is blended with the pooled covariance by ``pooling``, and shrunk towards the diagonal of the
    overall variances by ``shrinkage``. Other labels are ignored, and rows are not deduplicated. An empty class falls
    back to the overall moments, so scores equal the smoothed prior: 0.5 if there are no examples at all.
    """
    num_features = len(STATISTICS)
    terms = [lit(1.0), *(col("statistics")[i] for i in range(num_features))]
    triu_idx = np.triu_indices(num_features + 1)
    examples = features_df.select("doc_id", "statistics").join(
        labels.select("doc_id", "label"), "doc_id"
    )
    products = posexplode(
        array(*(terms[row] * terms[column] for row, column in zip(*triu_idx)))
    )
    products_df = examples.where(col("label").isin(0, 1)).select(
        col("label").cast("int"), products
    )

    moments = np.zeros((2, num_features + 1, num_features + 1))
    for label, pos, total in products_df.groupBy("label", "pos").sum("col").collect():
        moments[label, triu_idx[0][pos], triu_idx[1][pos]] = moments[
            label, triu_idx[1][pos], triu_idx[0][pos]
        ] = total
    counts = moments[:, 0, 0]
    overall_moments = moments.sum(axis=0)
    class_params = [
        _mean_and_covariance(class_moments if count else overall_moments)
        for class_moments, count in zip(moments, counts)
    ]
    priors = (counts + 1) / (counts.sum() + 2)
    pooled_cov = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_params)
    )
    variances = _mean_and_covariance(overall_moments)[1].diagonal()

    def build_gaussian(
        mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> Gaussian:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * variances + VARIANCE_FLOOR
        )
        return Gaussian(
            mean, np.linalg.inv(np.linalg.cholesky(shrunk_cov)), np.log(prior)
        )

    return QualityModel(
        *(build_gaussian(*params, prior) for params, prior in zip(class_params, priors))
    )


def score(
    features_df: DataFrame, model: QualityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add or replace ``score``, the probability that a document is good. Identical texts get identical scores."""

    def compute_scores(statistics: pa.Array) -> list[np.ndarray]:
        features = Ragged.of_lists(statistics).values.reshape(-1, len(STATISTICS))
        return [
            sigmoid(model.good.log_density(features) - model.poor.log_density(features))
        ]

    return add_computed_columns(
        features_df, "statistics", compute_scores, "score double", keep
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Sizes are log-scaled and ratios arcsine-transformed to stabilise variance."""
    data = Ragged.of_texts(texts)
    char_classes = classify_characters(data.values, _classify_character)
    is_char_start = data.values & 0xC0 != 0x80
    char_counts = {
        char_class: data.holding((char_classes == char_class) & is_char_start).reduce()
        for char_class in KINDS
        if char_class != SPACE
    }
    non_space_count = sum(char_counts.values())

    starts, lengths = find_spans(data, char_classes != SPACE)
    words = span_hashes(ascii_lower(data), starts, lengths)
    vocabulary, frequencies = words.tally()
    trigrams = shingles(words, 3)
    lines = word_hashes(data, data.values != ord("\n"))

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + DAMPING)))

    def duplicate_ratio(rows: Ragged) -> np.ndarray:
        return arcsine_ratio(rows.lengths - rows.tally()[0].lengths, rows.lengths)

    statistics = {
        "words": np.log1p(words.lengths),
        "word_length": np.log1p(non_space_count / np.maximum(words.lengths, 1)),
        "vocabulary_growth": np.log(vocabulary.lengths + 2) / np.log(words.lengths + 2),
        "capitals": arcsine_ratio(char_counts[CAPITAL], non_space_count),
        "digits": arcsine_ratio(char_counts[DIGIT], non_space_count),
        "stops": arcsine_ratio(char_counts[STOP], non_space_count),
        "symbols": arcsine_ratio(char_counts[SYMBOL], non_space_count),
        "short_words": arcsine_ratio(
            starts.holding(lengths <= 3).reduce(), words.lengths
        ),
        "commonest_word": arcsine_ratio(
            vocabulary.holding(frequencies).reduce(np.maximum), words.lengths
        ),
        "repeated_trigrams": duplicate_ratio(trigrams),
        "lines": np.log1p(lines.lengths),
        "repeated_lines": duplicate_ratio(lines),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character.isupper():
        return CAPITAL
    if character in STOP_PUNCTUATION:
        return STOP
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from ``moments``, the summed outer products of (1, statistics) with itself."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
