"""Next-day purchase propensity model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, log1p, when

from clickloom.analyses.items import BEHAVIORS, behavior_count_aggregates
from clickloom.functions.predicates import all_not_null
from clickloom.functions.times import DAY, HOUR, floor_div, time_between
from clickloom.models import classifier
from clickloom.sinks.outputs import write_metrics, write_table
from clickloom.workspace import materialize

FEATURES = [*BEHAVIORS, "active_hours", "idle_hours"]

# Event counts decay exponentially with this half-life, so features are comparable across history lengths.
HALF_LIFE_HOURS = 72


def purchase_propensity(
    behavior: DataFrame, cutoff: int, output_dir: str, horizon: int = DAY
) -> DataFrame:
    """Predict, for each user seen before ``cutoff``, the probability of a purchase in the next ``horizon`` seconds.

    The model is trained on features as of one horizon earlier, whose labels are known at the cutoff.
    The returned ``bought`` column is the actual outcome and is used only for evaluation. Writes ``model``,
    ``scores`` and ``quality.json`` to ``output_dir``.
    """
    examples = materialize(
        _build_user_features(behavior, cutoff - horizon, horizon), "propensity"
    )
    classifier.train(examples, FEATURES, "bought", f"{output_dir}/model")
    scored = classifier.score(
        _build_user_features(behavior, cutoff, horizon), FEATURES, f"{output_dir}/model"
    )
    scores = write_table(
        scored.select("user_id", "score", "bought"), f"{output_dir}/scores"
    )
    write_metrics(
        behavior.sparkSession,
        f"{output_dir}/quality.json",
        classifier.compute_ranking_metrics(scores, "bought"),
    )
    return scores


def _build_user_features(behavior: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """Compute per-user features from events before ``cutoff``, and the ``bought`` label for the following ``horizon``."""
    age = col("age")
    is_before_cutoff = age >= 0
    weight = when(is_before_cutoff, F.pow(0.5, age / HALF_LIFE_HOURS))
    return (
        behavior.where(all_not_null("user_id") & (col("epoch_s") < cutoff + horizon))
        .groupBy(
            "user_id",
            floor_div(time_between("epoch_s", lit(cutoff - 1)), HOUR).alias("age"),
        )
        .agg(*behavior_count_aggregates())
        .groupBy("user_id")
        .agg(
            *(
                log1p(F.sum(weight * col(f"{name}_cnt"))).alias(name)
                for name in BEHAVIORS
            ),
            log1p(F.sum(weight)).alias("active_hours"),
            log1p(
                F.min(when(is_before_cutoff, least(age, lit(HALF_LIFE_HOURS))))
            ).alias("idle_hours"),
            bool_or(~is_before_cutoff & (col("buy_cnt") > 0)).alias("bought"),
        )
        .where(all_not_null("idle_hours"))
    )
