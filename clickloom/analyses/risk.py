"""Cross-log risk analyses: users who trigger multiple rules, and accounts linked by shared IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.analyses.ads import CLICK_CAP, cap_offences
from clickloom.analyses.logins import failure_pairs_by_event_time
from clickloom.functions.predicates import is_non_empty, all_not_null
from clickloom.functions.times import day_of
from clickloom.operators.graphs import connected_components, compute_shortest_distances
from clickloom.operators.skew import salted_join
from clickloom.workspace import materialize


def user_risk_daily(
    clicks: DataFrame, logins: DataFrame, behavior: DataFrame
) -> DataFrame:
    """Count cap warnings, login alerts and purchases for each user and day with at least one warning or alert."""
    keys = ["user_id", "day"]

    def count_by_user_day(alias: str, df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias(alias))

    failure_pairs = failure_pairs_by_event_time(logins).withColumn(
        "day", day_of("last_time")
    )
    purchases = behavior.where(
        (col("behavior") == "buy") & all_not_null("user_id", "epoch_s")
    )
    return (
        count_by_user_day("ad_warnings", cap_offences(clicks))
        .join(count_by_user_day("login_pairs", failure_pairs), keys, "full")
        .join(
            count_by_user_day(
                "purchases", purchases.withColumn("day", day_of("epoch_s"))
            ),
            keys,
            "left",
        )
        .fillna(0, ["ad_warnings", "login_pairs", "purchases"])
    )


def _user_ip_edges(logins: DataFrame, event_type: str) -> DataFrame:
    return logins.where(
        (col("event_type") == event_type) & all_not_null("user_id") & is_non_empty("ip")
    ).select("user_id", "ip")


def login_attack_rings(logins: DataFrame) -> DataFrame:
    """Find connected components (rings) of accounts linked by failed logins from shared IP addresses.

    Returns one row per user in a ring of two or more users. The ring ID is its smallest user ID.
    """
    user_ips = materialize(_user_ip_edges(logins, "fail").distinct(), "failure-links")
    # Connect each IP's users to a single anchor user, so the edge count is linear in the number of user-IP pairs.
    ip_anchors = user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor"))
    edges = salted_join(user_ips, ip_anchors, ["ip"]).select(
        col("user_id").alias("a"), col("anchor").alias("b")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "user_id"), "ring-members"
    )

    anchor_ip_counts = ip_anchors.groupBy(col("anchor").alias("user_id")).agg(
        count("*").alias("addresses")
    )
    rings = (
        members.join(anchor_ip_counts, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            count("*").alias("user_cnt"),
            F.sum("addresses").alias("ip_cnt"),
        )
    )
    return salted_join(members, rings, ["component"]).drop("component")


def blacklist_distance(
    clicks: DataFrame, logins: DataFrame, cap: int = CLICK_CAP
) -> DataFrame:
    """Count the hops from each account to the nearest cap offender, where a hop is a shared login IP address."""
    offenders = (
        cap_offences(clicks, cap).select(col("user_id").alias("node")).distinct()
    )
    distances = compute_shortest_distances(
        _user_ip_edges(logins, "success").toDF("node", "group"), offenders
    )
    return distances.toDF("user_id", "hops", "nearest_offender")
