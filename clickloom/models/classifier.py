"""Logistic regression on named feature columns, shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from clickloom.sinks import files

SCORE_STEPS = 10_000


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a model and save it to ``path``. Does nothing if ``examples`` is empty."""
    if not examples.isEmpty():
        training_data = _with_feature_vector(examples, feature_cols).select(
            "features", col(label_col).cast("double").alias("label")
        )
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
            training_data
        ).save(path)


def score(df: DataFrame, feature_cols: Sequence[str], path: str) -> DataFrame:
    """Add ``score``: the positive-class probability from the model at ``path``, or 0.5 if no model exists."""
    if not files.exists(df.sparkSession, path):
        return df.withColumn("score", lit(0.5))
    model = (
        LogisticRegressionModel.load(path).setRawPredictionCol("").setPredictionCol("")
    )
    scored = model.transform(_with_feature_vector(df, feature_cols))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))


def compute_ranking_metrics(scored: DataFrame, label_col: str) -> dict:
    """Return the class counts and the ROC AUC, which is None unless both classes are present.

    Scores are binned in steps of ``1 / SCORE_STEPS``, so only one row per bin is collected to the driver.
    """
    is_positive = col(label_col).cast("boolean")
    bins = scored.groupBy(F.round(col("score") * SCORE_STEPS)).agg(
        count_if(is_positive), count_if(~is_positive)
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(array(*(col(name).cast("double") for name in feature_cols))),
    )
