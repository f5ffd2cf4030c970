"""Queries on login failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.analyses import logins
from clickloom.jobs import logins as jobs
from clickloom.plans import fragments as sql
from clickloom.plans.archives import (
    archive_by_arrival,
    archive_by_event_time,
    archive_feed_files,
)
from clickloom.sinks.outputs import write_by_label
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import replay
from clickloom.workspace import new_temp_path

_EVENT_PAIR_TEXT = (
    "'login fail  2 time in ' || first_time || '   to   ' || last_time AS msg"
)
_ARRIVAL_PAIR_TEXT = "'login fail 2 times in 2s' AS msg"


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_log")


def _failure_pairs_sql(source: str, order: str) -> str:
    return f"""(
        SELECT seq, user_id, lag(epoch_s) OVER w AS first_time, epoch_s AS last_time
        FROM {source} WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY {order})
        QUALIFY event_type = 'fail' AND lag(event_type) OVER w = 'fail' AND last_time < first_time + 2
    )"""


def _failure_runs_sql(source: str) -> str:
    """Return SQL that assigns one ``run`` ID to a user's consecutive failures and the event that ends them."""
    return f"""(
        SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
               sum(if(event_type = 'fail', 0, 1)) OVER (PARTITION BY user_id ORDER BY epoch_s DESC, seq DESC) AS run
        FROM {source} WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    )"""


def _failure_bursts_sql(source: str) -> str:
    return f"""
        WITH RECURSIVE runs AS {_failure_runs_sql(source)}, starts AS (
            SELECT user_id, run, min(epoch_s) AS first_time FROM runs WHERE failed GROUP BY ALL
            UNION ALL
            SELECT user_id, run, min(epoch_s)
            FROM starts JOIN runs USING (user_id, run) WHERE failed AND epoch_s > first_time + 2 GROUP BY ALL
        )
        SELECT user_id, first_time, max(epoch_s) AS last_time, count(*) AS fail_count,
               'login fail in 2s for ' || count(*) || ' times.' AS msg
        FROM (SELECT *, unnest(generate_series(first_time, first_time + 2)) AS epoch_s FROM starts)
        JOIN runs USING (user_id, run, epoch_s)
        GROUP BY user_id, run, first_time HAVING bool_and(failed) AND count(*) > 2
    """


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of more than two login failures within two seconds."""
    return logins.failure_bursts(_read_logins(spark, data_dir))


LOGIN_FAIL_BURSTS_SQL = _failure_bursts_sql("login_log")


def login_fail_burst_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the login feed through the streaming burst detector, and return its alerts."""
    return replay(
        jobs.failure_burst_job,
        archive_feed_files(spark, data_dir, "login"),
        output=output,
    ).read("alerts")


LOGIN_FAIL_BURST_JOB_SQL = (
    f"SELECT * EXCLUDE (fail_count) FROM ({_failure_bursts_sql(sql.LOGIN_FEED)})"
)


def login_burst_late_rows_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the logins in arrival order through the burst detector that includes late rows, and return its alerts."""
    return replay(
        jobs.arrival_burst_job,
        archive_by_arrival(spark, data_dir, "login_log"),
        output=output,
    ).read("alerts")


def login_fail_pairs_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login failures that are consecutive in arrival order and under two seconds apart."""
    return logins.failure_pairs_by_arrival(_read_logins(spark, data_dir))


LOGIN_FAIL_PAIRS_ARRIVAL_SQL = (
    f"SELECT *, {_ARRIVAL_PAIR_TEXT} FROM {_failure_pairs_sql('login_log', 'seq')}"
)


def login_fail_arrival_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the login feed through the streaming arrival-order pair detector, and return its alerts."""
    return replay(
        jobs.failure_arrival_job,
        archive_feed_files(spark, data_dir, "login", "seq"),
        output=output,
    ).read("alerts")


LOGIN_FAIL_ARRIVAL_JOB_SQL = (
    f"SELECT *, {_ARRIVAL_PAIR_TEXT} FROM {_failure_pairs_sql(sql.LOGIN_FEED, 'seq')}"
)


def login_fail_pairs_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login failures that are consecutive in event-time order and under two seconds apart."""
    return logins.failure_pairs_by_event_time(_read_logins(spark, data_dir))


LOGIN_FAIL_PAIRS_EVENT_SQL = f"SELECT *, {_EVENT_PAIR_TEXT} FROM {_failure_pairs_sql('login_log', 'epoch_s, seq')}"


def login_fail_pattern_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the login feed through the streaming event-time pair detector, and return its alerts."""
    return replay(
        jobs.failure_pattern_job,
        archive_feed_files(spark, data_dir, "login"),
        output=output,
    ).read("alerts")


LOGIN_FAIL_PATTERN_JOB_SQL = f"SELECT *, {_EVENT_PAIR_TEXT} FROM {_failure_pairs_sql(sql.LOGIN_FEED, 'epoch_s, seq')}"


def login_pairs_late_dropped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reproduce the pair alerts of a streaming job with a three-second watermark delay, storing late rows separately."""
    labelled_df = logins.label_late_logins(_read_logins(spark, data_dir))
    stored_df = write_by_label(
        labelled_df, output or new_temp_path(spark, "login-lateness")
    )
    return logins.failure_pairs_by_event_time(
        stored_df.where(col("label") == "on_time")
    ).drop("msg")


_LOGINS_ON_TIME = f"""(
    SELECT * FROM login_log QUALIFY (max(epoch_s) OVER {sql.PRECEDING_ARRIVALS_WINDOW} - epoch_s > 3) IS NOT TRUE
)"""
LOGIN_PAIRS_LATE_DROPPED_SQL = (
    f"SELECT * FROM {_failure_pairs_sql(_LOGINS_ON_TIME, 'epoch_s, seq')}"
)


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the alert counts of the three login-failure detectors per user."""
    return logins.compare_detectors(_read_logins(spark, data_dir))


LOGIN_DETECTOR_COMPARISON_SQL = f"""
    SELECT user_id, coalesce(b.n, 0) AS bursts, coalesce(a.n, 0) AS arrival_pairs, coalesce(e.n, 0) AS event_pairs
    FROM (SELECT user_id, count(*) AS n FROM ({LOGIN_FAIL_BURSTS_SQL}) GROUP BY ALL) b
    FULL JOIN (SELECT user_id, count(*) AS n FROM ({LOGIN_FAIL_PAIRS_ARRIVAL_SQL}) GROUP BY ALL) a USING (user_id)
    FULL JOIN (SELECT user_id, count(*) AS n FROM ({LOGIN_FAIL_PAIRS_EVENT_SQL}) GROUP BY ALL) e USING (user_id)
"""


def login_spray_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: IP addresses with failed logins on ten or more accounts within ten minutes."""
    return logins.spray_addresses(_read_logins(spark, data_dir))


LOGIN_SPRAY_ADDRESSES_SQL = f"""
    SELECT ip, window_end, count(DISTINCT user_id) AS user_cnt, count(*) AS fail_cnt
    FROM (SELECT *, {sql.explode_window_ends("epoch_s", 600, 60)} FROM login_log)
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
    GROUP BY ALL HAVING user_cnt >= 10
"""


def account_takeover_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the login log through the account takeover detector (failures, then a success), and return its alerts."""
    return replay(
        jobs.account_takeover_job,
        archive_by_event_time(spark, data_dir, "login_log"),
        output=output,
    ).read("alerts")


ACCOUNT_TAKEOVER_STREAM_SQL = f"""
    WITH runs AS {_failure_runs_sql("login_log")}
    SELECT s.seq, user_id, s.ip, s.epoch_s AS success_time, min(f.epoch_s) AS first_time, count(*) AS fail_cnt
    FROM runs s JOIN runs f USING (user_id, run)
    WHERE s.event_type = 'success' AND f.failed AND s.epoch_s - f.epoch_s < 60
    GROUP BY ALL HAVING fail_cnt >= 3
"""
