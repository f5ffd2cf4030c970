"""Queries on page requests."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analyses import pages
from clickloom.jobs import pages as jobs
from clickloom.plans import fragments as sql
from clickloom.plans.archives import archive_access_log_files, archive_by_arrival
from clickloom.sinks.outputs import write_reports
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay
from clickloom.workspace import new_temp_path

_REQUESTS_WITH_MARK = f"(SELECT *, max({sql.EPOCH_SECONDS}) OVER {sql.PRECEDING_ARRIVALS_WINDOW} - 60 AS mark FROM page_requests)"


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_requests")


def _windowed_views_sql(requests: str) -> str:
    return f"SELECT *, {sql.explode_window_ends(sql.EPOCH_SECONDS, 600, 5)} FROM {requests} WHERE method = 'GET' AND url IS NOT NULL"


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most requested URLs in ten-minute windows sliding every five seconds."""
    return pages.hot_pages(_read_requests(spark, data_dir))


HOT_PAGES_SQL = sql.top_n_per_window(_windowed_views_sql("page_requests"), "url", 3)


def hot_pages_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each window's page ranking as a text report, in window order, and return the reports."""
    return write_reports(
        pages.page_reports(hot_pages(spark, data_dir)),
        output or new_temp_path(spark, "page-reports"),
    )


HOT_PAGES_REPORT_SQL = sql.format_reports(HOT_PAGES_SQL, "url", "page URL")


def hot_pages_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw access logs through the streaming page ranking job and return the stored ranking."""
    return replay(
        jobs.hot_pages_job, archive_access_log_files(spark, data_dir), output=output
    ).read("ranking")


HOT_PAGES_JOB_SQL = sql.top_n_per_window(
    _windowed_views_sql(sql.ACCESS_REQUESTS), "url", 3
)


def hot_pages_revised_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay requests in arrival order and return the page ranking, including updates from late requests."""
    return replay(
        jobs.revised_pages_job,
        archive_by_arrival(spark, data_dir, "page_requests"),
        output=output,
    ).read("ranking")


HOT_PAGES_REVISED_STREAM_SQL = sql.top_n_per_window(
    f"SELECT * FROM ({_windowed_views_sql(_REQUESTS_WITH_MARK)}) WHERE mark IS NULL OR mark < window_end + 60",
    "url",
    3,
)


def page_views_lost_to_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per window that a streaming job with a 60-second watermark delay keeps and drops."""
    return pages.views_lost_to_lateness(_read_requests(spark, data_dir))


PAGE_VIEWS_LOST_TO_LATENESS_SQL = f"""
    SELECT window_end, count(*) FILTER (mark IS NULL OR mark < window_end) AS counted,
           count(*) FILTER (mark >= window_end) AS lost
    FROM ({_windowed_views_sql(_REQUESTS_WITH_MARK)}) GROUP BY ALL
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return pages.page_transitions(_read_requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = """
    WITH steps AS (
        SELECT lag(url) OVER visit AS from_url, url AS to_url, epoch_ms - lag(epoch_ms) OVER visit AS pause
        FROM page_requests
        WHERE method = 'GET' AND ip IS NOT NULL AND epoch_ms IS NOT NULL AND NOT starts_with(url, '/static/')
        WINDOW visit AS (PARTITION BY ip ORDER BY epoch_ms, seq)
    )
    SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability
    FROM steps WHERE from_url <> to_url AND pause <= 1800000 GROUP BY from_url, to_url
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the page transition graph, rather than by raw request counts."""
    return pages.page_importance(_read_requests(spark, data_dir))


PAGE_IMPORTANCE_SQL = f"""
    WITH RECURSIVE moves AS ({PAGE_TRANSITIONS_SQL}), urls AS (
        SELECT url, url IN (SELECT from_url FROM moves) AS leads_on, count(*) OVER () AS n
        FROM (SELECT from_url AS url FROM moves UNION SELECT to_url FROM moves)
    ), ranks AS (
        SELECT 0 AS step, url, 1 / n AS score FROM urls
        UNION ALL
        SELECT step + 1, url,
               0.15 / n + 0.85 * (coalesce(received, 0) + sum(CASE WHEN leads_on THEN 0 ELSE score END) OVER () / n)
        FROM ranks JOIN urls USING (url) LEFT JOIN (
            SELECT to_url AS url, sum(score * probability) AS received
            FROM ranks JOIN moves ON url = from_url GROUP BY 1
        ) USING (url)
        WHERE step < 20
    )
    SELECT url, score FROM ranks WHERE step = 20
"""


def request_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag IP addresses that make more than 30 requests in a minute as likely scrapers."""
    return pages.request_rate_alerts(_read_requests(spark, data_dir))


REQUEST_RATE_ALERTS_SQL = f"""
    WITH rates AS (
        SELECT ip, epoch_ms, count(*) OVER (PARTITION BY ip ORDER BY epoch_ms RANGE 59999 PRECEDING) AS rate
        FROM page_requests WHERE ip IS NOT NULL AND epoch_ms IS NOT NULL
    )
    SELECT ip, {sql.day_of(sql.EPOCH_SECONDS)} AS day, count(*) AS requests_over, min(epoch_ms) AS first_over_ms,
           max(rate) AS peak_rate
    FROM rates WHERE rate > 30 GROUP BY ALL
"""


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (at least 0.5% of a day's requests) using bounded memory."""
    return pages.approx_heavy_urls(_read_requests(spark, data_dir))


EXACT_DAILY_URL_COUNTS_SQL = f"""
    SELECT *, sum(cnt) OVER (PARTITION BY day)::BIGINT AS day_total
    FROM (
        SELECT {sql.day_of(sql.EPOCH_SECONDS)} AS day, url, count(*) AS cnt
        FROM page_requests WHERE method = 'GET' AND url IS NOT NULL AND epoch_ms IS NOT NULL GROUP BY ALL
    )
"""


def page_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per page and day."""
    return pages.entries_and_exits(_read_requests(spark, data_dir))


PAGE_ENTRIES_AND_EXITS_SQL = f"""
    WITH marked AS (
        SELECT *, ifnull(epoch_ms - lag(epoch_ms) OVER (PARTITION BY ip ORDER BY epoch_ms, seq), 0) > 1800000 AS opens
        FROM page_requests
        WHERE method = 'GET' AND ip IS NOT NULL AND epoch_ms IS NOT NULL AND NOT starts_with(url, '/static/')
    ), whole_visits AS (
        SELECT min({sql.day_of(sql.EPOCH_SECONDS)}) AS day, list(url ORDER BY epoch_ms, seq) AS urls
        FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY epoch_ms, seq) AS visit FROM marked)
        GROUP BY ip, visit
    )
    SELECT day, url, count(*) AS visits, count(*) FILTER (url = urls[1]) AS entries,
           count(*) FILTER (url = urls[-1]) AS exits, count(*) FILTER (list_unique(urls) = 1) AS bounces,
           bounces / nullif(entries, 0) AS bounce_rate
    FROM (SELECT *, unnest(list_distinct(urls)) AS url FROM whole_visits) GROUP BY day, url
"""
