"""Prepare a raw corpus for training: language and toxicity filtering, exact and near deduplication, and packing.

Each stage takes the session, the previous stage's output and the table directory. Every stage except the last
returns the retained rows with all their columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm import exact_dedup, jaccard, language, toxicity
from clickloom.llm.queries import (
    TOXIC_FROM,
    in_fold,
    build_packing_plan,
    read_corpus,
    read_training_labels,
)
from clickloom.workspace import new_temp_path, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no corpus language with a probability of at least 0.5.

    A null ``lang`` only excludes a document from training. If every ``lang`` is null, no language is recognized.
    """
    return language.filter_by_language(docs, language.fit(docs.where(~in_fold(3, 1))))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fit on the labeled ones. Keep all if none is labeled toxic."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit(docs, read_training_labels(spark, sf_dir, "toxic")),
        TOXIC_FROM,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest ID. Null texts count as empty."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles). Blank texts are kept."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 2,048, splitting long texts. Null or empty texts yield one EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the checkpoint directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_temp_path(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
