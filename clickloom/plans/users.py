"""Queries on user browsing, purchases and retention."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analyses import users
from clickloom.jobs import users as jobs
from clickloom.plans import fragments as sql
from clickloom.plans.archives import archive_by_arrival, archive_by_event_time
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay

_EVENTS = (
    "(SELECT * FROM behavior_log WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL)"
)


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def behavior_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the behaviour log in arrival order through the deduplication job and return the unique events."""
    return replay(
        jobs.behavior_dedup_job,
        archive_by_arrival(spark, data_dir, "behavior_log"),
        output=output,
    ).read("events")


BEHAVIOR_DEDUP_STREAM_SQL = (
    "SELECT DISTINCT * EXCLUDE (seq) FROM behavior_log WHERE epoch_s IS NOT NULL"
)


def user_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the behaviour log through the sessionization job (30-minute inactivity gap) and return the sessions."""
    return replay(
        jobs.sessions_job,
        archive_by_event_time(spark, data_dir, "behavior_log"),
        output=output,
    ).read("sessions")


USER_SESSIONS_STREAM_SQL = f"""
    WITH pauses AS (
        SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pause FROM {_EVENTS}
    ), sessions AS (
        SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS session
        FROM pauses
    )
    SELECT user_id, min(epoch_s) AS first_time, max(epoch_s) AS last_time, count(*) AS event_cnt,
           count(*) FILTER (behavior = 'pv') AS pv_cnt, count(*) FILTER (behavior = 'buy') AS buy_cnt
    FROM sessions GROUP BY user_id, session
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List historical add-to-cart events not followed by a purchase of the item within an hour."""
    return users.abandoned_carts(_read_behavior(spark, data_dir))


def abandoned_carts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the behaviour log through the streaming cart abandonment job and return the abandoned carts."""
    return replay(
        jobs.abandoned_carts_job,
        archive_by_event_time(spark, data_dir, "behavior_log"),
        output=output,
    ).read("carts")


ABANDONED_CARTS_SQL = f"""
    SELECT seq, user_id, item_id, epoch_s AS cart_time, epoch_s + 3600 AS deadline
    FROM {_EVENTS} cart
    WHERE behavior = 'cart' AND item_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM {_EVENTS} buy
        WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
          AND (buy.epoch_s, buy.seq) > (cart.epoch_s, cart.seq) AND buy.epoch_s < cart.epoch_s + 3600
    )
"""


def view_then_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impulse purchases: views where the user's next event is a purchase of that item within 15 minutes."""
    return users.view_then_buy(_read_behavior(spark, data_dir))


VIEW_THEN_BUY_SQL = f"""
    SELECT seq AS buy_seq, lag(seq) OVER w AS view_seq, user_id, item_id,
           lag(epoch_s) OVER w AS view_time, epoch_s AS buy_time
    FROM {_EVENTS}
    WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)
    QUALIFY behavior = 'buy' AND lag(behavior) OVER w = 'pv' AND lag(item_id) OVER w = item_id
        AND buy_time - view_time < 900
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, unique visitors and first-time visitors per hour."""
    return users.hourly_traffic(_read_behavior(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
    WITH views AS (
        SELECT user_id, {sql.explode_window_ends("epoch_s", 3600, 3600)},
               epoch_s = min(epoch_s) OVER (PARTITION BY user_id) AS is_first
        FROM behavior_log WHERE behavior = 'pv'
    ), hours AS (
        SELECT window_end, count(*) AS pv_cnt, count(DISTINCT user_id) AS visitors,
               count(DISTINCT user_id) FILTER (is_first) AS new_visitors
        FROM views GROUP BY ALL
    )
    SELECT *, sum(new_visitors) OVER (ORDER BY window_end)::BIGINT AS visitors_to_date FROM hours
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per category at each stage of the ordered funnel: view, save (cart or favourite), buy."""
    return users.purchase_funnel(_read_behavior(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH paths AS (
        SELECT category_id, string_agg(behavior, ' ' ORDER BY epoch_s, seq) AS path
        FROM {_EVENTS} WHERE category_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
        GROUP BY category_id, user_id
    )
    SELECT category_id, count(*) AS viewers, count(*) FILTER (regexp_matches(path, 'pv.*(cart|fav)')) AS savers,
           count(*) FILTER (regexp_matches(path, 'pv.*(cart|fav).*buy')) AS buyers, buyers / viewers AS conversion
    FROM paths WHERE contains(path, 'pv') GROUP BY category_id
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by day offset for each daily cohort of new users."""
    return users.user_retention(_read_behavior(spark, data_dir))


USER_RETENTION_SQL = f"""
    WITH days AS (
        SELECT user_id, {sql.day_of("epoch_s")} AS day FROM {_EVENTS}
    ), cohorts AS (
        SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
        FROM days GROUP BY user_id
    )
    SELECT cohort_day, (day - cohort_day)::INT AS day_offset, count(DISTINCT user_id) AS active_users, cohort_size,
           active_users / cohort_size AS retention
    FROM days JOIN cohorts USING (user_id) GROUP BY cohort_day, day_offset, cohort_size
"""
