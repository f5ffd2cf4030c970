"""Ad click fraud detection, including for users who stay under the daily click cap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    lit,
    log1p,
    pmod,
    try_add,
)

from clickloom.functions.predicates import all_not_null
from clickloom.functions.times import DAY, HOUR, SHOP_UTC_OFFSET, floor_to
from clickloom.models import classifier
from clickloom.sinks.outputs import write_metrics, write_table
from clickloom.workspace import materialize

# Selected by cross-validation on the training reviews, excluding the holdout set.
FEATURES = ["clicks", "provinces", "hours", "night_share"]
NIGHT_END_SECONDS = 6 * HOUR


def click_fraud_scores(
    clicks: DataFrame, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Predict a fraud probability for each user with clicks, training on the labelled, non-holdout reviews.

    Writes ``model``, ``scores`` and ``quality.json`` (metrics on the holdout set) to ``output_dir``.
    """
    user_features = materialize(_build_click_features(clicks), "click-habits")
    labels = reviews.where(all_not_null("is_fraud")).withColumn(
        "is_fraud", col("is_fraud") == 1
    )
    classifier.train(
        user_features.join(labels.where(~col("holdout")), "user_id"),
        FEATURES,
        "is_fraud",
        f"{output_dir}/model",
    )
    scored = classifier.score(user_features, FEATURES, f"{output_dir}/model")
    scores = write_table(
        scored.select("user_id", "click_cnt", "score"), f"{output_dir}/scores"
    )
    holdout = scores.join(labels.where("holdout"), "user_id")
    write_metrics(
        clicks.sparkSession,
        f"{output_dir}/quality.json",
        classifier.compute_ranking_metrics(holdout, "is_fraud"),
    )
    return scores


def _build_click_features(clicks: DataFrame) -> DataFrame:
    """Compute per-user features: click count, distinct provinces, distinct hours and share of night-time clicks."""
    distinct_count_cols = {
        "provinces": col("province"),
        "hours": floor_to("epoch_s", HOUR),
    }
    is_night = (
        pmod(try_add("epoch_s", lit(SHOP_UTC_OFFSET)), lit(DAY)) < NIGHT_END_SECONDS
    )
    return (
        clicks.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("click_cnt"),
            log1p(count("*")).alias("clicks"),
            *(
                log1p(approx_count_distinct(column, rsd=0.1)).alias(name)
                for name, column in distinct_count_cols.items()
            ),
            (count_if(is_night) / count("*")).alias("night_share"),
        )
    )
