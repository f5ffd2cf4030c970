"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

The vocabulary is selected by :mod:`clickloom.llm.toxic_terms`. Document frequencies are computed over the whole
corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode

from clickloom.llm.batches import add_computed_columns, filter_by_predicate
from clickloom.llm.block_max import BlockMaxIndex
from clickloom.llm.calibration import platt_scaling, sigmoid
from clickloom.llm.ragged import Ragged
from clickloom.llm.sampling import stratified_sample
from clickloom.llm.toxic_terms import (
    count_terms,
    deduplicate_examples,
    select_discriminative_terms,
    tf_idf,
)
from clickloom.workspace import materialize

# Each neighbour's vote is weighted by 1 / (cosine distance + DISTANCE_FLOOR). ABSTENTION_WEIGHT equals the weight of
# a neighbour at distance 1 and prevents a few distant neighbours from determining the score on their own.
DISTANCE_FLOOR = 0.05
ABSTENTION_WEIGHT = 1 / (1 + DISTANCE_FLOOR)

SCORES_SCHEMA = "score double, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the Platt scaling parameters that map a vote share to a probability."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    slope: float
    intercept: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity score and the nearest examples it is based on."""
        terms, counts = count_terms(texts, self.vocabulary)
        indices, similarities = self.index.nearest(
            terms, tf_idf(terms, counts, self.idf), self.neighbours
        )
        scores = sigmoid(
            self.slope * toxic_vote_share(indices, similarities, self.is_toxic)
            + self.intercept
        )
        matches = Ragged(
            indices.ravel(), self.neighbours * np.arange(len(indices) + 1)
        ).where(indices.ravel() >= 0)
        fields = [
            self.example_ids[matches.values],
            similarities[indices >= 0],
            self.is_toxic[matches.values],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"])
        return scores, pa.ListArray.from_arrays(matches.offsets, evidence)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 10_000,
    num_neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on at most ``per_class`` documents of each class.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic). Other labels are ignored.
    The vocabulary comes from the sampled examples, so ``per_class`` bounds the size of the model sent to each task.
    Exact and near duplicates are removed so that a frequently copied insult does not make all its words look toxic.
    If there are no toxic examples, every text scores 0.
    """
    labels = labels.where(col("label").isin(0, 1)).select(
        "doc_id", (col("label") == 1).alias("label")
    )
    sample, sampling_rates = stratified_sample(docs, labels, per_class)
    examples = deduplicate_examples(sample)
    vocabulary = select_discriminative_terms(examples)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        terms, counts = count_terms(texts, vocabulary)
        return [terms.to_lists(), terms.holding(counts).to_lists()]

    term_counts = materialize(
        add_computed_columns(
            docs, "text", vectorize, "terms array<int>, counts array<int>", ["doc_id"]
        ),
        "terms",
    )
    doc_frequencies = np.zeros(len(vocabulary) + 1)
    for term, frequency in (
        term_counts.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = frequency
    idf = 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))

    # Sort so that examples with the same terms are adjacent in the index, which tightens the block-max bounds.
    vectors = term_counts.join(
        broadcast(examples.select("doc_id", "label")), "doc_id"
    ).distinct()
    vectors = (
        vectors.repartition(1)
        .sortWithinPartitions("terms", "counts", "doc_id", "label")
        .toArrow()
    )
    terms = Ragged.of_lists(vectors["terms"])
    is_toxic = vectors["label"].to_numpy()
    weights = tf_idf(terms, Ragged.of_lists(vectors["counts"]).values, idf)
    index = BlockMaxIndex(terms, weights)

    slope, intercept = 0.0, -math.inf
    if is_toxic.any():
        slope, intercept = platt_scaling(
            _leave_one_out_votes(index, terms, weights, is_toxic, num_neighbours),
            is_toxic,
        )
        intercept += math.log(sampling_rates.get(False, 1.0) / sampling_rates[True])
    example_ids = vectors["doc_id"].to_numpy()
    return ToxicityModel(
        vocabulary, idf, index, example_ids, is_toxic, num_neighbours, slope, intercept
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add or replace ``score`` (the probability that the whole text is toxic) and ``evidence`` (its nearest examples).

    Texts with no vocabulary terms, including null and empty texts, have no evidence and get the baseline probability
    of such examples. Similarity ties are broken by index order, so identical texts get identical results.
    """
    return add_computed_columns(docs, text_col, model.judge, SCORES_SCHEMA, keep)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return filter_by_predicate(
        docs, "text", lambda texts: model.judge(texts)[0] < threshold
    )


def toxic_vote_share(
    indices: np.ndarray, similarities: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the toxic neighbours' share of the distance-weighted votes. Index -1 marks a missing neighbour."""
    votes = (indices >= 0) / (1 - similarities + DISTANCE_FLOOR)
    return (votes * np.append(is_toxic, False)[indices]).sum(axis=1) / (
        votes.sum(axis=1) + ABSTENTION_WEIGHT
    )


def _leave_one_out_votes(
    index: BlockMaxIndex,
    terms: Ragged,
    weights: np.ndarray,
    is_toxic: np.ndarray,
    num_neighbours: int,
) -> np.ndarray:
    """Return each example's toxic vote share, excluding the example from its own neighbours."""
    indices, similarities = index.nearest(terms, weights, num_neighbours + 1)
    non_self = np.argsort(
        indices == np.arange(len(indices))[:, None], axis=1, kind="stable"
    )[:, :num_neighbours]
    return toxic_vote_share(
        np.take_along_axis(indices, non_self, 1),
        np.take_along_axis(similarities, non_self, 1),
        is_toxic,
    )
