"""Queries on the app's marketing channels."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analyses import marketing
from clickloom.jobs import marketing as jobs
from clickloom.plans import fragments as sql
from clickloom.plans.archives import archive_by_event_time
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay

_ACTIVITY = """(
    SELECT * FROM marketing_events WHERE behavior <> 'uninstall' AND channel IS NOT NULL AND epoch_ms IS NOT NULL
)"""
_IDENTIFIED = """(
    SELECT * FROM marketing_events WHERE user_id <> '00000000-0000-0000-0000-000000000000' AND epoch_ms IS NOT NULL
)"""


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behaviour in one-day windows sliding every five seconds."""
    return marketing.marketing_by_channel(_read_events(spark, data_dir))


def marketing_by_channel_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the marketing log through the streaming sliding-window count job and return the stored counts."""
    events = archive_by_event_time(spark, data_dir, "marketing_events")
    return replay(jobs.channel_counts_job, events, output=output).read("counts")


MARKETING_BY_CHANNEL_SQL = f"""
    WITH seen AS (
        SELECT DISTINCT channel, behavior, {sql.EPOCH_SECONDS} AS second,
               count(*) OVER (PARTITION BY channel, behavior ORDER BY {sql.EPOCH_SECONDS}) AS so_far
        FROM {_ACTIVITY}
    ), windows AS (
        SELECT DISTINCT channel, behavior, unnest(range(midnight, midnight + 2 * 86400, 5)) AS window_end
        FROM (SELECT DISTINCT channel, behavior, {sql.floor_to("second", 86400)} AS midnight FROM seen)
    )
    SELECT window_end - 86400 AS window_start, window_end, w.channel, w.behavior,
           at_end.so_far - coalesce(at_start.so_far, 0) AS cnt
    FROM windows w
    ASOF JOIN seen at_end
        ON w.channel = at_end.channel AND w.behavior = at_end.behavior AND window_end > at_end.second
    ASOF LEFT JOIN seen at_start
        ON w.channel = at_start.channel AND w.behavior = at_start.behavior AND window_end - 86400 > at_start.second
    WHERE cnt > 0
"""


def approx_channel_reach_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the marketing log through the streaming reach job and return each channel's estimated daily reach."""
    events = archive_by_event_time(spark, data_dir, "marketing_events")
    return replay(jobs.channel_reach_job, events, output=output).read("reach")


EXACT_CHANNEL_REACH_SQL = f"""
    SELECT channel, window_end, count(*) AS cnt, count(DISTINCT user_id) AS reach
    FROM (SELECT *, {sql.explode_window_ends(sql.EPOCH_SECONDS, 86400, 3600)} FROM {_ACTIVITY} WHERE user_id IS NOT NULL)
    GROUP BY ALL
"""


def channel_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and inter-event gaps per channel to detect outages and bot traffic."""
    return marketing.channel_window_profile(_read_events(spark, data_dir))


CHANNEL_WINDOW_PROFILE_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch_ms - lag(epoch_ms) OVER (PARTITION BY channel, window_end ORDER BY epoch_ms) AS gap
        FROM (SELECT *, {sql.explode_window_ends(sql.EPOCH_SECONDS, 3600, 3600)} FROM marketing_events WHERE channel IS NOT NULL)
    )
    SELECT channel, window_end, count(*) AS cnt, count(DISTINCT user_id) AS user_cnt,
           median(gap::DOUBLE) AS median_gap_ms, max(gap) AS max_gap_ms
    FROM gaps GROUP BY ALL
"""


def marketing_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users who view, download, install and uninstall the app, per channel and day."""
    return marketing.marketing_funnel_by_channel(_read_events(spark, data_dir))


MARKETING_FUNNEL_BY_CHANNEL_SQL = f"""
    SELECT {sql.day_of(sql.EPOCH_SECONDS)} AS day, channel,
           count(DISTINCT user_id) FILTER (behavior = 'view') AS viewers,
           count(DISTINCT user_id) FILTER (behavior = 'download') AS downloaders,
           count(DISTINCT user_id) FILTER (behavior = 'install') AS installers,
           count(DISTINCT user_id) FILTER (behavior = 'uninstall') AS uninstallers,
           installers / nullif(viewers, 0) AS install_rate
    FROM marketing_events WHERE user_id IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
    GROUP BY day, channel
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute app installs to channels using first-touch, last-touch and linear attribution."""
    return marketing.install_attribution(_read_events(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
    WITH known AS (
        SELECT * FROM {_IDENTIFIED} WHERE channel IS NOT NULL
    ), installs AS (
        SELECT * FROM known WHERE behavior = 'install'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) = 1
    ), touches AS (
        SELECT coalesce(v.channel, i.channel) AS channel, count(*) OVER (PARTITION BY i.user_id) AS n,
               row_number() OVER (PARTITION BY i.user_id ORDER BY v.epoch_ms, v.seq) AS place
        FROM installs i LEFT JOIN known v
            ON v.user_id = i.user_id AND v.behavior = 'view'
           AND (v.epoch_ms, v.seq) < (i.epoch_ms, i.seq) AND i.epoch_ms - v.epoch_ms < 86400000
    )
    SELECT channel, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = n) AS last_touch,
           sum(1 / n) AS even_credit
    FROM touches GROUP BY ALL
"""


def quick_uninstalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of installs followed by an uninstall within a day."""
    return marketing.quick_uninstalls(_read_events(spark, data_dir))


QUICK_UNINSTALLS_SQL = f"""
    WITH fates AS (
        SELECT channel, EXISTS (
            SELECT 1 FROM {_IDENTIFIED} u
            WHERE u.user_id = i.user_id AND u.behavior = 'uninstall'
              AND (u.epoch_ms, u.seq) > (i.epoch_ms, i.seq) AND u.epoch_ms - i.epoch_ms < 86400000
        ) AS removed
        FROM {_IDENTIFIED} i WHERE behavior = 'install' AND channel IS NOT NULL
    )
    SELECT channel, count(*) AS installs, count(*) FILTER (removed) AS undone, undone / installs AS undone_rate
    FROM fates GROUP BY channel
"""
