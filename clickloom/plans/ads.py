"""Queries on ad clicks and the daily click cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.analyses import ads
from clickloom.functions.messages import WARNING_LABEL
from clickloom.jobs import ads as jobs
from clickloom.jobs.merges import open_blacklist_table, merge_offenders
from clickloom.plans import fragments as sql
from clickloom.plans.archives import archive_by_arrival, archive_feed_files
from clickloom.sinks.outputs import write_by_label, write_table
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay
from clickloom.workspace import new_temp_path


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")


def _numbered_clicks_sql(source: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS click_no
        FROM (SELECT *, {sql.day_of("epoch_s")} AS day FROM {source})
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
    )"""


def _province_counts_sql(source: str, counted: str) -> str:
    return f"""
        SELECT window_end, province, count(*) AS cnt
        FROM (SELECT province, {sql.explode_window_ends("epoch_s", 3600, 5)} FROM {source} WHERE {counted})
        WHERE province IS NOT NULL GROUP BY ALL
    """


def _uncapped_province_counts_sql(source: str) -> str:
    label_expr = "strftime(make_timestamp(window_end * 1000000), '%Y/%m/%d-%H:%M:%S')"
    return f"SELECT window_end, {label_expr} AS window_label, province, cnt FROM ({_province_counts_sql(source, 'true')})"


NUMBERED_CLICKS = _numbered_clicks_sql("ad_click_log")


def ad_click_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the daily cap to stored clicks, and write each to the passed, warning, dropped or invalid output."""
    routed_df = ads.route_clicks(_read_clicks(spark, data_dir))
    stored_df = write_by_label(
        routed_df, output or new_temp_path(spark, "routed-clicks"), "route"
    )
    return stored_df.select(
        "seq", "user_id", "ad_id", "day", "click_no", "route", "msg"
    )


AD_CLICK_ROUTING_SQL = f"""
    SELECT seq, user_id, ad_id, {sql.day_of("epoch_s")} AS day, click_no,
           CASE WHEN click_no <= 100 THEN 'passed' WHEN click_no = 101 THEN 'warning'
                WHEN click_no > 101 THEN 'dropped' ELSE 'invalid' END AS route,
           CASE WHEN click_no = 101 THEN 'Click ad over 100 times today.' END AS msg
    FROM ad_click_log LEFT JOIN (SELECT seq, click_no FROM {NUMBERED_CLICKS}) USING (seq)
"""


def ad_blacklist_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the ad-click feed through the streaming click cap, and return its warnings."""
    clicks = replay(
        jobs.ad_blacklist_job,
        archive_feed_files(spark, data_dir, "ad_click"),
        output=output,
    ).read("clicks")
    return clicks.where(col("label") == WARNING_LABEL).select(
        "user_id", "ad_id", "day", "epoch_s", "msg"
    )


AD_BLACKLIST_JOB_SQL = f"""
    SELECT user_id, ad_id, day, epoch_s, 'Click ad over 100 times today.' AS msg
    FROM {_numbered_clicks_sql(sql.AD_CLICK_FEED)} WHERE click_no = 101
"""


def ad_cap_late_clicks_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay clicks in arrival order, including late events and invalid timestamps, and return each click's route."""
    return replay(
        jobs.arrival_cap_job,
        archive_by_arrival(spark, data_dir, "ad_click_log"),
        output=output,
    ).read("clicks")


AD_CAP_LATE_CLICKS_JOB_SQL = f"""
    WITH clicks AS (
        SELECT *, max(epoch_s) OVER (ORDER BY seq) AS clock, {sql.day_of("clock")} AS cap_day FROM ad_click_log
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s >= 0 AND epoch_s < 4102444800
    ), judged AS (
        SELECT seq, cap_day, clock - epoch_s AS lag_s,
               row_number() OVER (PARTITION BY user_id, ad_id, cap_day ORDER BY seq) AS click_no
        FROM clicks
    )
    SELECT seq, user_id, ad_id, cap_day, lag_s, click_no,
           CASE WHEN click_no <= 100 THEN 'passed' WHEN click_no = 101 THEN 'warning'
                WHEN click_no > 101 THEN 'dropped' ELSE 'invalid' END AS route,
           CASE WHEN click_no = 101 THEN 'Click ad over 100 times today.' END AS msg
    FROM ad_click_log LEFT JOIN judged USING (seq)
"""


def ad_blacklist_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the user-ad pairs that exceed the daily cap into a persistent blacklist table, and return it."""
    table = open_blacklist_table(spark, output or new_temp_path(spark, "blacklist"))
    merge_offenders(table, _read_clicks(spark, data_dir))
    return table.read()


AD_BLACKLIST_UPSERT_SQL = f"""
    SELECT user_id, ad_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS offence_days,
           count(*) AS dropped_clicks
    FROM {NUMBERED_CLICKS} WHERE click_no > 100 GROUP BY ALL
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks within the daily cap per province over the last hour, every five seconds."""
    return ads.clicks_by_province(_read_clicks(spark, data_dir))


AD_CLICKS_BY_PROVINCE_SQL = _province_counts_sql(NUMBERED_CLICKS, "click_no <= 100")


def ad_clicks_by_province_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the ad-click feed through the streaming click cap and province count, and return the stored counts."""
    return replay(
        jobs.province_clicks_job,
        archive_feed_files(spark, data_dir, "ad_click"),
        output=output,
    ).read("counts")


AD_CLICKS_BY_PROVINCE_JOB_SQL = _province_counts_sql(
    _numbered_clicks_sql(sql.AD_CLICK_FEED), "click_no <= 100"
)


def ad_clicks_by_province_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ad clicks per province and one-hour sliding window, with a display label per window."""
    return ads.with_window_label(
        ads.clicks_by_province(_read_clicks(spark, data_dir), cap=None)
    )


AD_CLICKS_BY_PROVINCE_UNCAPPED_SQL = _uncapped_province_counts_sql("ad_click_log")


def ad_clicks_by_province_uncapped_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the ad-click feed through the streaming province count without the cap, and return the stored counts."""
    archive = archive_feed_files(spark, data_dir, "ad_click")
    return replay(jobs.uncapped_province_clicks_job, archive, output=output).read(
        "counts"
    )


AD_CLICKS_BY_PROVINCE_UNCAPPED_JOB_SQL = _uncapped_province_counts_sql(
    sql.AD_CLICK_FEED
)


def ad_cap_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks that the daily cap passes and drops per city, per province and overall."""
    return ads.cap_impact(_read_clicks(spark, data_dir))


AD_CAP_IMPACT_ROLLUP_SQL = f"""
    SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS grain,
           province, city, count(*) FILTER (click_no <= 100) AS passed, count(*) FILTER (click_no > 100) AS dropped,
           count(DISTINCT user_id) FILTER (click_no > 100) AS capped_users
    FROM {NUMBERED_CLICKS} GROUP BY ROLLUP (province, city)
"""


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's five most clicked ads per day, after applying the click cap."""
    return ads.top_ads_by_province(_read_clicks(spark, data_dir))


TOP_ADS_BY_PROVINCE_SQL = f"""
    SELECT day, province, row_number() OVER (PARTITION BY day, province ORDER BY count(*) DESC, ad_id) AS row_num,
           ad_id, count(*) AS cnt, count(DISTINCT user_id) AS user_cnt
    FROM {NUMBERED_CLICKS} WHERE click_no <= 100 AND province IS NOT NULL
    GROUP BY day, province, ad_id QUALIFY row_num <= 5
"""


def ad_cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily click caps by the warnings they would raise and the clicks they would drop."""
    return ads.cap_sweep(_read_clicks(spark, data_dir))


AD_CAP_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {cap} AS cap, count(*) FILTER (click_no = {cap} + 1) AS warnings,
           count(DISTINCT user_id) FILTER (click_no > {cap}) AS capped_users,
           count(*) FILTER (click_no <= {cap}) AS passed, count(*) FILTER (click_no > {cap}) AS dropped
    FROM {NUMBERED_CLICKS}
    """ for cap in (5, 10, 20, 50, 100, 200))


def ad_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last allowed ad click in the preceding hour, and aggregate per ad."""
    return ads.click_attribution(
        _read_clicks(spark, data_dir), read_table(spark, data_dir, "behavior_log")
    )


AD_CLICK_ATTRIBUTION_SQL = f"""
    WITH passed AS (
        SELECT * FROM {NUMBERED_CLICKS} WHERE click_no <= 100
    ), credits AS (
        SELECT c.seq, b.seq AS purchase, b.user_id AS buyer
        FROM behavior_log b JOIN passed c ON c.user_id = b.user_id AND b.epoch_s - c.epoch_s BETWEEN 0 AND 3599
        WHERE b.behavior = 'buy'
        QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.epoch_s DESC, c.seq DESC) = 1
    )
    SELECT ad_id, count(DISTINCT seq) AS passed_clicks, count(purchase) AS purchases, count(DISTINCT buyer) AS buyers
    FROM passed LEFT JOIN credits USING (seq) GROUP BY ALL
"""


def approx_ad_reach_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an audience sketch per ad and day, and estimate daily and cumulative reach from the sketches alone."""
    sketches = ads.build_daily_audience_sketches(_read_clicks(spark, data_dir))
    return ads.estimate_reach_from_sketches(
        write_table(sketches, output or new_temp_path(spark, "ad-audiences"), ["day"])
    )


EXACT_AD_REACH_SQL = f"""
    SELECT ad_id, day, count(DISTINCT user_id) AS day_reach,
           sum(count(DISTINCT user_id) FILTER (is_new)) OVER (PARTITION BY ad_id ORDER BY day)::BIGINT AS reach_to_date
    FROM (SELECT *, day = min(day) OVER (PARTITION BY ad_id, user_id) AS is_new FROM {NUMBERED_CLICKS})
    GROUP BY ad_id, day
"""
