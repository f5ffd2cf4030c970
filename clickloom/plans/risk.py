"""Queries on risk signals across the logs."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analyses import risk
from clickloom.plans import fragments as sql
from clickloom.plans.ads import NUMBERED_CLICKS
from clickloom.plans.logins import LOGIN_FAIL_PAIRS_EVENT_SQL
from clickloom.sources.tables import read_table


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count click-cap warnings, login alerts and purchases for each user and day with a warning or alert."""
    logs = (
        read_table(spark, data_dir, table)
        for table in ("ad_click_log", "login_log", "behavior_log")
    )
    return risk.user_risk_daily(*logs)


USER_RISK_DAILY_SQL = f"""
    SELECT user_id, {sql.day_of("epoch_s")} AS day, count(*) FILTER (kind = 'ad') AS ad_warnings,
           count(*) FILTER (kind = 'login') AS login_pairs, count(*) FILTER (kind = 'buy') AS purchases
    FROM (
        SELECT user_id, epoch_s, 'ad' AS kind FROM {NUMBERED_CLICKS} WHERE click_no = 101
        UNION ALL SELECT user_id, last_time, 'login' FROM ({LOGIN_FAIL_PAIRS_EVENT_SQL})
        UNION ALL SELECT user_id, epoch_s, 'buy' FROM behavior_log WHERE behavior = 'buy'
    )
    GROUP BY ALL HAVING ad_warnings + login_pairs > 0
"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts and IP addresses linked by failed logins to detect coordinated attacks."""
    return risk.login_attack_rings(read_table(spark, data_dir, "login_log"))


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's graph distance, via shared login IP addresses, to a user who exceeded the click cap."""
    clicks, logins = (
        read_table(spark, data_dir, table) for table in ("ad_click_log", "login_log")
    )
    return risk.blacklist_distance(clicks, logins)
