"""Feature selection for toxicity vectors: words and word prefixes associated with the toxic label.

A toxic text consists mostly of ordinary words, so nearest neighbours over the full vocabulary would match on topic.
Prefixes pool the evidence from inflected forms of an insult and generalize to forms not seen in training.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    size,
    when,
)

from clickloom.llm.batches import add_computed_columns
from clickloom.llm.ragged import Ragged, lengths_to_offsets
from clickloom.llm.text import (
    minhash_band_keys,
    classify_characters,
    is_letter,
    shingles,
    span_prefixes,
    span_hashes,
    find_spans,
)
from clickloom.workspace import materialize

STEM_BYTES = (4, 5, 6, 7)

# Minimum ratio of a term's frequency in toxic examples to its frequency in clean examples.
MIN_LIFT = 8

# A term gets full weight in an example if it occurs at least once per PROMINENT_WITHIN words, and proportionally less
# otherwise. Weights are fixed-point integers scaled by PARTS, so that sums do not depend on aggregation order.
PROMINENT_WITHIN = 200
PARTS = 1000


def extract_words_and_prefixes(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return hashes of each text's lower-cased words (runs of letters), and per word a row of its prefixes and hash.

    A prefix is 0 if the word is shorter than the prefix size.
    """
    data = Ragged.of_texts(pc.utf8_lower(texts))
    starts, lengths = find_spans(
        data, classify_characters(data.values, is_letter).view(bool)
    )
    words = span_hashes(data, starts, lengths)
    return (
        words,
        np.stack([*span_prefixes(data, starts, lengths, STEM_BYTES), words.values]).T,
    )


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the ``vocabulary`` indices of each text's distinct terms, and their counts.

    A word counts towards each of its forms (prefixes and full word) in the vocabulary, which distinguishes an insult
    from a harmless word with the same prefix. A text with at least one match also gets an extra feature at index
    ``len(vocabulary)``, holding its total word count.
    """
    words, forms = extract_words_and_prefixes(texts)
    vocab_array = pa.array(vocabulary)
    vocab_idx = np.column_stack(
        [pc.index_in(form, value_set=vocab_array).fill_null(-1) for form in forms.T]
    ).ravel()
    matched_terms, counts = (
        Ragged(vocab_idx, words.offsets * forms.shape[1]).where(vocab_idx >= 0).tally()
    )
    has_match = matched_terms.lengths > 0
    row_ends = matched_terms.offsets[1:][has_match]
    features = Ragged(
        np.insert(matched_terms.values, row_ends, len(vocabulary)),
        lengths_to_offsets(matched_terms.lengths + has_match),
    )
    return features, np.insert(counts, row_ends, words.lengths[has_match])


def tf_idf(terms: Ragged, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return TF-IDF weights for the output of :func:`count_terms`, L2-normalized so that dot products are cosines.

    The word count feature distinguishes an isolated match from sustained abuse. It is log-scaled so that large
    amounts of harmless text cannot mask a toxic passage.
    """
    weights = np.where(
        terms.values == len(idf) - 1, 1 + np.log1p(counts), counts * idf[terms.values]
    )
    return terms.holding(weights).unit_rows().values


def deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates: examples that share a MinHash band key with one of the same label and a lower ``doc_id``.

    Returns ``doc_id``, ``label``, the distinct ``terms`` and their fixed-point weights in ``shares``.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        words, forms = extract_words_and_prefixes(texts)
        terms = Ragged(forms.ravel(), words.offsets * forms.shape[1])
        terms, counts = terms.where(terms.values != 0).tally()
        weights = np.minimum(
            PARTS,
            PARTS
            * PROMINENT_WITHIN
            * counts
            // np.repeat(words.lengths, terms.lengths),
        )
        band_keys = minhash_band_keys(shingles(words, 3), bands=6, band_size=6)
        return [
            terms.to_lists(),
            terms.holding(weights).to_lists(),
            band_keys.to_lists(),
        ]

    schema = "terms array<long>, shares array<short>, keys array<long>"
    features_df = materialize(
        add_computed_columns(
            sample_df, "text", extract_features, schema, ["doc_id", "label"]
        ),
        "examples",
    )
    band_keys_df = features_df.select("doc_id", "label", explode("keys").alias("key"))
    first_seen_counts_df = (
        band_keys_df.groupBy("label", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "label")
        .count()
    )
    joined_df = features_df.join(
        broadcast(materialize(first_seen_counts_df, "examples")),
        ["doc_id", "label"],
        "left",
    )
    return joined_df.where(coalesce("count", lit(0)) >= size("keys")).select(
        "doc_id", "label", "terms", "shares"
    )


def select_discriminative_terms(examples: DataFrame) -> np.ndarray:
    """Select the terms whose association with toxicity passes a G-test, corrected for multiple comparisons.

    Uses sequential covering: each iteration removes the toxic examples covered by the terms selected so far. Among
    the remaining examples, insults in rare languages become significant, while words that merely co-occur with a
    known insult drop out. The loop ends when an iteration selects nothing, which is guaranteed because every other
    iteration covers additional examples.
    """
    toxic_total, clean_total = examples.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    is_candidate = (toxic_freq > 1) & (
        toxic_freq * clean_total >= MIN_LIFT * clean_freq * toxic_total
    )

    def weighted_doc_freq(label: bool) -> Column:
        return F.sum(when(col("label") == label, col("share")).otherwise(0)) / PARTS

    doc_terms_df = examples.select(
        "doc_id", "label", inline(arrays_zip("terms", "shares")).alias("term", "share")
    )
    doc_freqs_df = doc_terms_df.groupBy("term").agg(
        weighted_doc_freq(True).alias("toxic"), weighted_doc_freq(False).alias("clean")
    )
    tested_terms_df = materialize(doc_freqs_df.where(toxic_freq > 1), "terms")
    candidates_df = materialize(
        doc_terms_df.where("label").join(
            tested_terms_df.where(is_candidate).drop("toxic"), "term"
        ),
        "terms",
    )

    selected_terms = []
    num_uncovered = toxic_total
    min_gain = math.log1p(tested_terms_df.count())
    while True:
        gain = _log_likelihood_gain(toxic_freq, clean_freq, num_uncovered, clean_total)
        significant_df = (
            candidates_df.groupBy("term", "clean")
            .agg(weighted_doc_freq(True).alias("toxic"))
            .where(is_candidate & (gain > min_gain))
        )
        new_terms = [
            row.term for row in significant_df.orderBy(gain.desc(), "term").collect()
        ]
        if not new_terms:
            return np.array(selected_terms, np.int64).view(np.uint64)
        selected_terms += new_terms
        covered_df = (
            candidates_df.join(broadcast(significant_df), "term", "left_semi")
            .select("doc_id")
            .distinct()
        )
        num_uncovered -= covered_df.count()
        candidates_df = materialize(
            candidates_df.join(broadcast(covered_df), "doc_id", "left_anti"), "terms"
        )


def _log_likelihood_gain(
    toxic_freq: Column, clean_freq: Column, toxic_total: int, clean_total: int
) -> Column:
    """Return the log-likelihood gain from fitting separate toxicity rates to examples with and without a term."""

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (positives + negatives))).otherwise(0)
            for count in (positives, negatives)
        )

    split_log_likelihood = log_likelihood(toxic_freq, clean_freq) + log_likelihood(
        toxic_total - toxic_freq, clean_total - clean_freq
    )
    return split_log_likelihood - log_likelihood(lit(toxic_total), lit(clean_total))
