"""Bounded stratified samples of labelled documents for training classifiers."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, when, xxhash64

from clickloom.llm.joins import broadcast_join_if_small
from clickloom.workspace import materialize

MAX_CLASSES = 1000


def stratified_sample(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict[Any, float]]:
    """Sample at most ``per_class`` ids per class from ``labels`` (``doc_id``, ``label``), using a hash of the id.

    Returns the sampled ``doc_id``, ``label`` and ``text``, and the sampling fraction of each class. Null ids and
    null labels are ignored, and duplicate label rows are sampled at most once.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"the labels hold more than {MAX_CLASSES} classes")

    # Downsample each class to about twice its quota first to keep the window partitions small.
    uniform_hash = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    fractions = [
        when(col("label") == label, (2 * per_class + 100) / size)
        for label, size in class_sizes.items()
    ]
    rank = row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    )
    ranked_df = (
        labels.where(uniform_hash < coalesce(*fractions, lit(0.0)))
        .distinct()
        .withColumn("place", rank)
    )
    sampled_labels_df = materialize(
        ranked_df.where(col("place") <= per_class).drop("place"), "sample"
    )
    sample_df = broadcast_join_if_small(
        docs.select("doc_id", "text"), sampled_labels_df, "doc_id"
    )
    return sample_df, {
        label: min(1.0, per_class / size) for label, size in class_sizes.items()
    }
