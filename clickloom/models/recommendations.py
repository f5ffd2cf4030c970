"""Personalized top-N item recommendations.

A user's next item is modelled in two steps: a category is sampled from the user's preferences, then an item is
sampled by its popularity within that category. A short history gives unreliable preferences, so they are
smoothed towards the shop-wide distribution.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    mode,
    sequence,
    try_divide,
    when,
)

from clickloom.functions.predicates import all_not_null
from clickloom.operators.ordered import total, with_preceding
from clickloom.operators.ranking import top_n
from clickloom.operators.skew import find_hot_keys, salted_join
from clickloom.sinks.outputs import write_metrics, write_table
from clickloom.workspace import materialize, get_shuffle_partitions

# Every item is ranked twice (see the "shelf" column): in its own category and in this global one.
GLOBAL_CATEGORY = "all"

# Pseudo-count of items used to smooth a user's preferences towards the shop-wide distribution.
PRIOR_ITEMS = 5

# Ranks are exploded in ranges of this size to spread users with huge histories, such as crawlers, across tasks.
RANKS_PER_RANGE = 256


def item_recommendations(
    behavior: DataFrame, cutoff: int, output_dir: str, count: int = 10
) -> DataFrame:
    """Recommend ``count`` unseen items to each user active before ``cutoff``, training only on earlier events.

    Writes ``model``, ``recommendations`` and ``quality.json``, which compares the hit rate after the cutoff
    against a popularity baseline.
    """
    spark = behavior.sparkSession
    events = behavior.where(all_not_null("user_id", "item_id"))
    fit_preferences(events.where(col("epoch_s") < cutoff), f"{output_dir}/model")
    interactions, rankings, preferences = (
        spark.read.parquet(f"{output_dir}/model/{name}")
        for name in ("seen", "shelves", "tastes")
    )
    personalized = write_table(
        recommend(interactions, rankings, preferences, count),
        f"{output_dir}/recommendations",
    )
    baseline = recommend(
        interactions,
        rankings,
        preferences.where(col("shelf") == GLOBAL_CATEGORY),
        count,
    )
    metrics = _compute_hit_rates(
        events.where(col("epoch_s") >= cutoff), personalized, baseline
    )
    write_metrics(spark, f"{output_dir}/quality.json", metrics)
    return personalized


def fit_preferences(events: DataFrame, path: str) -> None:
    """Write user-item interactions (``seen``), popularity rankings (``shelves``) and user preferences (``tastes``)."""
    pairs = events.groupBy("user_id", "item_id").agg(
        F.min("category_id").alias("category_id")
    )
    interactions = write_table(pairs, f"{path}/seen")
    category = coalesce(
        mode("category_id", deterministic=True).cast("string"), lit("none")
    )
    items = materialize(
        interactions.groupBy("item_id").agg(
            category.alias("category"), F.count("*").alias("users")
        ),
        "items",
    )
    ranking_category = explode(array("category", lit(GLOBAL_CATEGORY))).alias("shelf")

    category_items = items.select(
        ranking_category, "item_id", "users", (-col("users")).alias("unpopularity")
    )
    ranked = with_preceding(
        category_items, ["shelf"], ["unpopularity", "item_id"], place=total(lit(1))
    )
    write_table(
        ranked.fillna(0, ["place"]).select("shelf", "place", "item_id", "users"),
        f"{path}/shelves",
    )

    # An item's score (the probability that it is the user's next item) is its user count times this affinity.
    pair_count = interactions.count()
    user_preference = when(
        col("shelf") != GLOBAL_CATEGORY, col("count") / col("shelf_users")
    ).otherwise(0)
    user_item_count = F.max("count").over(Window.partitionBy("user_id"))
    affinity = (user_preference + try_divide(lit(PRIOR_ITEMS), lit(pair_count))) / (
        user_item_count + PRIOR_ITEMS
    )
    enriched = salted_join(
        interactions,
        items,
        ["item_id"],
        hot=find_hot_keys(interactions, ["item_id"], pair_count),
    )
    counts = materialize(
        enriched.select("user_id", ranking_category)
        .groupBy("user_id", "shelf")
        .count(),
        "tastes",
    )
    preferences = salted_join(
        counts,
        category_items.groupBy("shelf").agg(F.sum("users").alias("shelf_users")),
        ["shelf"],
    )
    write_table(
        preferences.select("user_id", "shelf", "count", affinity.alias("affinity")),
        f"{path}/tastes",
    )


def recommend(
    interactions: DataFrame, rankings: DataFrame, preferences: DataFrame, count: int
) -> DataFrame:
    """Return each user's exact top ``count`` unseen items from a saved model, without scoring all items.

    Within a category, and across all categories a user has not interacted with, scores follow popularity. Each of
    the user's rankings therefore only needs to be scanned deep enough to guarantee ``count`` unseen items. The
    score at that depth is also a lower bound for pruning candidates from the user's other rankings.
    """
    score = col("affinity") * col("users")
    join_keys = ["shelf", "place"]
    max_ranks = preferences.withColumn("place", col("count") + (count - 1))
    min_score = (
        F.max(coalesce(score, lit(0)))
        .over(Window.partitionBy("user_id"))
        .alias("floor")
    )
    candidate_ranks = explode_ranks(
        salted_join(max_ranks, rankings, join_keys, "left").select(
            "user_id", *join_keys, "affinity", min_score
        )
    )
    candidates = (
        salted_join(
            candidate_ranks,
            rankings,
            join_keys,
            hot=find_hot_keys(explode_ranks(max_ranks), join_keys),
        )
        .where(score >= col("floor"))
        .groupBy("user_id", "item_id")
        .agg(F.max(score).alias("score"))
        .join(interactions, ["user_id", "item_id"], "left_anti")
    )
    return top_n(candidates, ["user_id"], "score", "item_id", count)


def explode_ranks(max_ranks: DataFrame) -> DataFrame:
    """Explode each row into one row per rank from 0 to its ``place``, repartitioning by rank range to avoid skew."""
    range_start = col("range_start")
    max_rank = col("place")
    return (
        max_ranks.withColumn(
            "range_start", explode(sequence(lit(0), max_rank, lit(RANKS_PER_RANGE)))
        )
        .repartition(
            get_shuffle_partitions(max_ranks.sparkSession), "user_id", "range_start"
        )
        .withColumn(
            "place",
            explode(
                sequence(
                    range_start, least(max_rank, range_start + (RANKS_PER_RANGE - 1))
                )
            ),
        )
        .drop("range_start")
    )


def _compute_hit_rates(
    test_events: DataFrame, personalized: DataFrame, baseline: DataFrame
) -> dict:
    """Return, for each recommender, the share of returning users who interacted with a recommended item."""
    sources = {"later": test_events, "model": personalized, "popularity": baseline}
    tagged = (
        df.select("user_id", "item_id", lit(name).alias("source"))
        for name, df in sources.items()
    )
    recommenders = ("model", "popularity")
    user_hits = (
        reduce(DataFrame.union, tagged)
        .groupBy("user_id", "item_id")
        .agg(*(bool_or(col("source") == name).alias(name) for name in sources))
        .groupBy("user_id")
        .agg(
            (bool_or("later") & bool_or("model")).alias("returned"),
            *(
                bool_or(col(name) & col("later")).alias(f"{name}_hit")
                for name in recommenders
            ),
        )
    )
    hit_rates = (
        avg(col(f"{name}_hit").cast("int")).alias(f"{name}_hit_rate")
        for name in recommenders
    )
    return (
        user_hits.where("returned")
        .agg(F.count("*").alias("returning_users"), *hit_rates)
        .first()
        .asDict()
    )
