"""Queries on item popularity."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analyses import items
from clickloom.jobs import items as jobs
from clickloom.jobs.merges import open_item_counts_table, merge_item_counts
from clickloom.plans import fragments as sql
from clickloom.plans.archives import (
    archive_feed_files,
    archive_topic_by_arrival,
    archive_topic_by_event_time,
)
from clickloom.sinks.outputs import write_reports
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay
from clickloom.workspace import new_temp_path


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def _windowed_views_sql(
    source: str = "behavior_log", known: str = "item_id IS NOT NULL"
) -> str:
    return f"SELECT *, {sql.explode_window_ends('epoch_s', 3600, 300)} FROM {source} WHERE behavior = 'pv' AND {known}"


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items of the last hour, every five minutes."""
    return items.hot_items(_read_behavior(spark, data_dir))


HOT_ITEMS_SQL = sql.top_n_per_window(_windowed_views_sql(), "item_id", 5)


def hot_items_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items with a Spark SQL query on the view of the window counts."""
    return items.rank_in_sql(
        items.item_view_counts(_read_behavior(spark, data_dir)), "item_view_counts"
    )


def hot_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the behaviour topic through the streaming item ranking, and return the stored ranking."""
    return replay(
        jobs.hot_items_job, archive_topic_by_event_time(spark, data_dir), output=output
    ).read("ranking")


HOT_ITEMS_JOB_SQL = sql.top_n_per_window(
    _windowed_views_sql(sql.BEHAVIOR_MESSAGES), "item_id", 5
)


def hot_items_changelog_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the behaviour feed into a changelog of the item ranking, and return the materialized ranking."""
    return replay(
        jobs.hot_items_changelog_job,
        archive_feed_files(spark, data_dir, "behavior"),
        output=output,
    ).read("ranking")


HOT_ITEMS_CHANGELOG_JOB_SQL = sql.top_n_per_window(
    _windowed_views_sql(sql.BEHAVIOR_FEED), "item_id", 5
)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the events and their counts per item and one-hour sliding window as SQL views, and return the counts."""
    items.register_item_views(_read_behavior(spark, data_dir))
    return spark.table("item_view_counts")


ITEM_VIEW_COUNTS_SQL = f"""
    SELECT item_id, window_end - 3600 AS window_start, window_end, count(*) AS cnt
    FROM ({_windowed_views_sql()}) GROUP BY ALL
"""


def item_mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact integer mean event time of each item's views per one-hour sliding window."""
    return items.item_mean_event_time(_read_behavior(spark, data_dir))


ITEM_MEAN_EVENT_TIME_SQL = f"""
    SELECT item_id, window_end, count(*) AS cnt, (sum(epoch_s) // count(*))::BIGINT AS mean_epoch_s
    FROM ({_windowed_views_sql()}) GROUP BY ALL
"""


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each window's item ranking as a text report, in window order, and return the reports."""
    return write_reports(
        items.item_reports(hot_items(spark, data_dir)),
        output or new_temp_path(spark, "item-reports"),
    )


HOT_ITEMS_REPORT_SQL = sql.format_reports(HOT_ITEMS_SQL, "item_id", "item ID")


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items per category and one-hour sliding window, with their share of category views."""
    return items.hot_items_per_category(_read_behavior(spark, data_dir))


HOT_ITEMS_PER_CATEGORY_SQL = f"""
    SELECT window_end, category_id,
           row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS row_num,
           item_id, cnt, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS view_share
    FROM (SELECT window_end, category_id, item_id, count(*) AS cnt FROM ({_windowed_views_sql()}) GROUP BY ALL)
    WHERE category_id IS NOT NULL
    QUALIFY row_num <= 5
"""


def hot_items_by_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by distinct viewers per one-hour sliding window, so that page reloads cannot inflate a rank."""
    return items.hot_items_by_unique_viewers(_read_behavior(spark, data_dir))


HOT_ITEMS_BY_UNIQUE_VIEWERS_SQL = sql.top_n_per_window(
    f"{_windowed_views_sql()} AND user_id IS NOT NULL",
    "item_id",
    5,
    "count(DISTINCT user_id)",
    "viewers",
)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive windows in the top five, with their start, length and best rank."""
    return items.hot_item_streaks(_read_behavior(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
    WITH entries AS (
        SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end) AS previous_end FROM ({HOT_ITEMS_SQL})
    ), streaks AS (
        SELECT *, max(window_end) FILTER (previous_end IS DISTINCT FROM window_end - 300)
                  OVER (PARTITION BY item_id ORDER BY window_end) AS first_end
        FROM entries
    )
    SELECT item_id, first_end, max(window_end) AS last_end, count(*) AS window_cnt,
           min(row_num) AS best_rank, max(cnt) AS peak_cnt
    FROM streaks GROUP BY ALL
"""


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five items with the largest hour-over-hour increase in views, every five minutes."""
    return items.trending_items(_read_behavior(spark, data_dir))


TRENDING_ITEMS_SQL = f"""
    WITH counts AS ({ITEM_VIEW_COUNTS_SQL}), compared AS (
        SELECT a.window_end, a.item_id, a.cnt, coalesce(b.cnt, 0) AS prev_cnt
        FROM counts a LEFT JOIN counts b ON b.item_id = a.item_id AND b.window_end = a.window_start
    )
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt - prev_cnt DESC, item_id) AS row_num,
           item_id, cnt, prev_cnt
    FROM compared WHERE cnt > prev_cnt QUALIFY row_num <= 5
"""


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct viewers per category and one-hour sliding window without storing every user ID."""
    return items.approx_category_visitors(_read_behavior(spark, data_dir))


EXACT_UNIQUE_VISITORS_SQL = f"""
    SELECT category_id, window_end, count(*) AS pv_cnt, count(DISTINCT user_id) AS visitors
    FROM ({_windowed_views_sql(known="user_id IS NOT NULL AND category_id IS NOT NULL")}) GROUP BY ALL
"""


def item_daily_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge the behaviour log into a table of counts per day and item, and return the table."""
    table = open_item_counts_table(spark, output or new_temp_path(spark, "item-counts"))
    merge_item_counts(table, _read_behavior(spark, data_dir), increments=3)
    return table.read()


ITEM_DAILY_COUNTS_MERGE_SQL = f"""
    SELECT {sql.day_of("epoch_s")} AS day, item_id,
           count(*) FILTER (behavior = 'pv') AS pv_cnt, count(*) FILTER (behavior = 'cart') AS cart_cnt,
           count(*) FILTER (behavior = 'fav') AS fav_cnt, count(*) FILTER (behavior = 'buy') AS buy_cnt
    FROM behavior_log
    WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    GROUP BY ALL
"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets among the items that a user adds to cart, favourites or buys on the same day."""
    return items.frequent_item_sets(_read_behavior(spark, data_dir))


FREQUENT_ITEM_SETS_SQL = f"""
    WITH RECURSIVE entries AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, {sql.day_of("epoch_s")}) AS basket, item_id
        FROM behavior_log
        WHERE behavior IN ('cart', 'fav', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    ), total AS (
        SELECT max(basket) AS n FROM entries
    ), sets AS (
        SELECT basket, [item_id] AS item_ids FROM entries
        UNION ALL
        SELECT basket, list_append(item_ids, item_id)
        FROM sets JOIN entries USING (basket)
        WHERE item_id > item_ids[-1]
        QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= greatest(3, (SELECT n FROM total) / 10000)
    )
    SELECT item_ids, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
    FROM sets WHERE len(item_ids) >= 2 GROUP BY item_ids
"""


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's five most similar items, by Jaccard similarity of their viewers."""
    return items.related_items(_read_behavior(spark, data_dir))


RELATED_ITEMS_SQL = """
    WITH viewers AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
        FROM (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL)
    ), pairs AS (
        SELECT a.item_id, b.item_id AS related_item_id, count(*) AS shared_viewers,
               count(*) / (max(a.audience + b.audience) - count(*)) AS similarity
        FROM viewers a JOIN viewers b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY a.item_id, b.item_id HAVING count(*) >= 2
    )
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id) AS row_num,
           related_item_id, shared_viewers, similarity
    FROM pairs QUALIFY row_num <= 5
"""


def item_window_closing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic in arrival order, and return each window's top items, closing message and late view count."""
    return replay(
        jobs.window_closing_job,
        archive_topic_by_arrival(spark, data_dir),
        output=output,
    ).read("windows")


ITEM_WINDOW_CLOSING_JOB_SQL = f"""
    WITH messages AS (
        SELECT *, row_number() OVER arrival AS place, max(epoch_s) OVER arrival AS clock
        FROM {sql.BEHAVIOR_MESSAGES} NATURAL JOIN (SELECT DISTINCT * EXCLUDE (msg_value) FROM behavior_topic)
        WHERE epoch_s BETWEEN 0 AND epoch(broker_time) + 3600
        WINDOW arrival AS (ORDER BY broker_time, msg_partition, msg_offset)
    ), advances AS (
        SELECT clock, place AS closed_at, msg_partition AS closing_partition, msg_offset AS closing_offset
        FROM messages QUALIFY place = min(place) OVER (PARTITION BY clock)
    ), counts AS (
        SELECT window_end, closing_partition, closing_offset, item_id,
               count(*) FILTER (ifnull(place < closed_at, true)) AS cnt, count(*) FILTER (place > closed_at) AS late
        FROM (SELECT item_id, place, {sql.explode_window_ends("epoch_s", 3600, 300)} FROM messages WHERE behavior = 'pv')
        ASOF LEFT JOIN advances ON window_end <= clock GROUP BY ALL
    )
    SELECT window_end, (list(item_id ORDER BY cnt DESC, item_id) FILTER (cnt > 0))[:5] AS top_items,
           sum(cnt)::BIGINT AS counted, sum(late)::BIGINT AS missed, closing_partition, closing_offset
    FROM counts GROUP BY window_end, closing_partition, closing_offset HAVING counted > 0
"""
