"""Queries that train a model on the logs and return its predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.models import (
    click_fraud,
    forecast,
    login_anomalies,
    propensity,
    recommendations,
    segments,
)
from clickloom.sources.tables import read_table
from clickloom.workspace import new_temp_path

# Train/test split in epoch seconds (2025-01-02 00:00 UTC+8): train on earlier events, evaluate on the rest.
CUTOFF = 1735747200


def item_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Train a recommender and return ten new items for each user."""
    behavior = read_table(spark, data_dir, "behavior_log")
    return recommendations.item_recommendations(
        behavior, cutoff, output or new_temp_path(spark, "recommendations")
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict from past behaviour which users will buy during the next day."""
    behavior = read_table(spark, data_dir, "behavior_log")
    return propensity.purchase_propensity(
        behavior, cutoff, output or new_temp_path(spark, "propensity")
    )


def click_fraud_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fraud model on reviewed accounts and score every user who clicked an ad."""
    clicks, reviews = (
        read_table(spark, data_dir, table)
        for table in ("ad_click_log", "ad_user_reviews")
    )
    return click_fraud.click_fraud_scores(
        clicks, reviews, output or new_temp_path(spark, "click-fraud")
    )


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into five segments by view, save and purchase activity."""
    return segments.user_segments(
        read_table(spark, data_dir, "behavior_log"),
        output or new_temp_path(spark, "segments"),
    )


def category_view_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Forecast the next day's hourly views of each category from its history."""
    behavior = read_table(spark, data_dir, "behavior_log")
    return forecast.category_view_forecast(
        behavior, cutoff, output or new_temp_path(spark, "forecast")
    )


def login_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: int = CUTOFF
) -> DataFrame:
    """Fit per-account profiles (IP addresses, hours, failure rate) and score logins at or after the cutoff."""
    logins = read_table(spark, data_dir, "login_log")
    profiles_path = output or new_temp_path(spark, "login-profiles")
    login_anomalies.fit_profiles(logins.where(col("epoch_s") < cutoff), profiles_path)
    return login_anomalies.score_logins(
        logins.where(col("epoch_s") >= cutoff), profiles_path
    )
