"""User segmentation with k-means on behaviour counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, lit, log1p

from clickloom.analyses.items import BEHAVIORS, behavior_count_aggregates
from clickloom.functions.predicates import all_not_null
from clickloom.sinks.outputs import write_table
from clickloom.workspace import materialize

COUNT_COLUMNS = [f"{name}_cnt" for name in BEHAVIORS]


def user_segments(
    behavior: DataFrame, output_dir: str, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster users by their log-transformed behaviour counts. Segments are numbered from least to most active.

    Writes each segment's centroid and size to ``<output_dir>/segments``.
    """
    user_counts = materialize(
        behavior.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*behavior_count_aggregates()),
        "user-counts",
    )
    assignments = _cluster_users(user_counts, num_segments, seed)
    centroid_cols = (avg(log1p(name)).alias(f"log_{name}") for name in COUNT_COLUMNS)
    write_table(
        assignments.groupBy("segment").agg(count("*").alias("users"), *centroid_cols),
        f"{output_dir}/segments",
    )
    return assignments


def _cluster_users(user_counts: DataFrame, num_segments: int, seed: int) -> DataFrame:
    features = array_to_vector(array(*map(log1p, COUNT_COLUMNS)))
    # Many users have identical counts, so deduplicate the points and weight each by its number of users.
    weighted_points = materialize(
        user_counts.groupBy(*COUNT_COLUMNS).count(), "user-points"
    )
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return user_counts.withColumn("segment", lit(0))
    k_means = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=1e-3, seed=seed
    )
    model = k_means.fit(weighted_points.withColumn("features", features))
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = lit(sorted(range(len(activity)), key=activity.__getitem__))
    segment = (array_position(clusters_by_activity, col("prediction")) - 1).cast("int")
    return model.transform(user_counts.withColumn("features", features)).select(
        *user_counts.columns, segment.alias("segment")
    )
