"""Tests that invalid timestamps and late rows neither fail a job nor cause it to drop other rows. All input is synthetic."""

from datetime import datetime
from functools import partial

import pytest

from clickloom.analyses import ads as ad_analyses
from clickloom.analyses import items as item_analyses
from clickloom.analyses import logins as login_analyses
from clickloom.analyses import orders as order_analyses
from clickloom.functions.times import MAX_SAFE_EPOCH_SECOND, SlidingWindow
from clickloom.jobs import ads, items, logins, marketing, orders, pages, users
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    InputDirectory,
    to_multiset,
    create_log_df,
    numbered,
    run_batches,
)

WINDOW = SlidingWindow(10, 5)
INT64_EXTREMES = [2**63 - 1, -(2**63)]
OUTLIER_TIMESTAMPS = [
    MIDNIGHT * 1000,
    MIDNIGHT * 10**6,
    MAX_SAFE_EPOCH_SECOND,
    -MAX_SAFE_EPOCH_SECOND,
    -7,
]

# Event times for each of the three input batches. The final event arrives late.
INPUT_BATCHES = [
    [MIDNIGHT, *OUTLIER_TIMESTAMPS, *INT64_EXTREMES],
    [MIDNIGHT + 100],
    [MIDNIGHT + 200, MIDNIGHT + 50],
]
PROCESSED_TIMESTAMPS = [MIDNIGHT, *OUTLIER_TIMESTAMPS, MIDNIGHT + 100, MIDNIGHT + 200]


def run(build_job, tmp_path, make_events, table=None, **job_options):
    """Run the job on ``make_events(ts)`` for each timestamp in ``INPUT_BATCHES``, and check the rejected and late outputs."""
    input_dir = InputDirectory(tmp_path / "in", table)
    seq_numbers = iter(range(1000))
    batches = [
        [(next(seq_numbers), *row) for ts in timestamps for row in make_events(ts)]
        for timestamps in INPUT_BATCHES
    ]
    job = run_batches(
        partial(build_job, input_dir.source, tmp_path / "out", **job_options),
        input_dir,
        batches,
    )
    assert set(to_multiset(job.read("rejected"), "reason")) == {("bad_clock",)}
    assert job.read("rejected").count() == len(INT64_EXTREMES) * len(make_events(0))
    assert set(to_multiset(job.read("late"), "epoch_s")) == {(MIDNIGHT + 50,)}
    return job


def expected_counts(key, timestamps=PROCESSED_TIMESTAMPS, repeats=1):
    return brute_force.window_counts([(key, ts) for ts in timestamps] * repeats, WINDOW)


def test_hot_items_ranks_outlier_timestamps_in_separate_windows(spark, tmp_path):
    def make_messages(ts):
        return [(0, datetime(2025, 1, 1), f"1,7,1,pv,{ts}".encode())]

    job = run(
        partial(items.hot_items_job, spark),
        tmp_path,
        make_messages,
        "behavior_topic",
        window=WINDOW,
    )
    assert to_multiset(job.read("ranking")) == to_multiset(
        brute_force.ranking(expected_counts(7), 5)
    )


def test_changelog_retains_open_windows_despite_outlier_timestamps(spark, tmp_path):
    build_job = partial(items.hot_items_changelog_job, spark)
    job = run(
        build_job,
        tmp_path,
        lambda ts: [(1, 7, 1, "pv", ts)],
        window=SlidingWindow(300, 100),
    )
    counts = brute_force.window_counts(
        [(7, ts) for ts in PROCESSED_TIMESTAMPS], SlidingWindow(300, 100)
    )
    assert to_multiset(job.read("ranking")) == to_multiset(
        brute_force.ranking(counts, 5)
    )


def test_late_click_counts_toward_cap_while_daily_window_is_open(spark, tmp_path):
    job = run(
        partial(ads.ad_blacklist_job, spark),
        tmp_path,
        lambda ts: [(1, 2, "p", "c", ts)],
        cap=3,
    )
    passed_clicks = [
        (ts, "passed") for ts in [*PROCESSED_TIMESTAMPS[:-1], MIDNIGHT + 50]
    ]
    assert to_multiset(job.read("clicks"), "epoch_s", "label") == to_multiset(
        [*passed_clicks, (MIDNIGHT + 200, "warning")]
    )


@pytest.mark.parametrize(
    "build", [ads.province_clicks_job, ads.uncapped_province_clicks_job]
)
def test_province_counts_tolerate_bad_timestamps(spark, tmp_path, build):
    job = run(
        partial(build, spark),
        tmp_path,
        lambda ts: [(1, 2, "p", "c", ts)],
        window=WINDOW,
    )
    expected = [(*group, count) for group, count in expected_counts("p").items()]
    assert to_multiset(
        job.read("counts"), "window_end", "province", "cnt"
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "build, alerts", [(logins.failure_burst_job, 1), (logins.failure_pattern_job, 2)]
)
def test_login_alerts_tolerate_bad_timestamps(spark, tmp_path, build, alerts):
    job = run(partial(build, spark), tmp_path, lambda ts: [(1, "", "fail", ts)] * 3)
    assert to_multiset(job.read("alerts"), "first_time", "last_time") == to_multiset(
        [(ts, ts) for ts in PROCESSED_TIMESTAMPS] * alerts
    )


def test_order_pay_job_tolerates_bad_timestamps(spark, tmp_path):
    build_job = partial(orders.order_pay_job, spark)
    job = run(
        build_job, tmp_path, lambda ts: [(1, "create", "", ts), (1, "pay", "", ts)]
    )
    assert to_multiset(job.read("verdicts"), "label") == {
        ("payed",): len(PROCESSED_TIMESTAMPS)
    }


def test_outlier_timestamps_form_separate_sessions(spark, tmp_path):
    job = run(
        partial(users.sessions_job, spark),
        tmp_path,
        lambda ts: [(1, 1, 1, "pv", ts)],
        "behavior_log",
        gap=9,
    )
    assert to_multiset(job.read("sessions"), "first_time", "last_time") == to_multiset(
        [(ts, ts) for ts in PROCESSED_TIMESTAMPS]
    )


def test_millisecond_jobs_handle_int64_extremes(spark, tmp_path):
    batches = [
        [MIDNIGHT * 1000, MIDNIGHT * 10**6, *INT64_EXTREMES],
        [MIDNIGHT * 1000 + 99_000],
    ]
    epoch_seconds = [epoch_ms // 1000 for batch in batches for epoch_ms in batch]

    def run_job(build_job, table, make_event):
        input_dir = InputDirectory(tmp_path / table, table)
        build_job = partial(
            build_job, spark, input_dir.source, tmp_path / f"{table}-out", WINDOW
        )
        return run_batches(
            build_job,
            input_dir,
            [numbered(map(make_event, batch)) for batch in batches],
        )

    job = run_job(
        marketing.channel_reach_job,
        "marketing_events",
        lambda epoch_ms: ("u", "view", "store", epoch_ms),
    )
    assert to_multiset(job.read("reach")) == to_multiset(
        [
            ("store", window_end, 1, 1)
            for window_end, _ in expected_counts(None, epoch_seconds)
        ]
    )
    job = run_job(
        pages.revised_pages_job,
        "page_requests",
        lambda epoch_ms: ("", "-", epoch_ms, "GET", "/"),
    )
    assert to_multiset(job.read("ranking")) == to_multiset(
        brute_force.ranking(
            expected_counts("/", epoch_seconds[:2] + epoch_seconds[-1:]), 3
        )
    )
    assert to_multiset(job.read("rejected"), "epoch_ms") == to_multiset(
        [(epoch_ms,) for epoch_ms in INT64_EXTREMES]
    )


def test_empty_batch_is_noop_and_row_after_finish_is_late(spark, tmp_path):
    input_dir = InputDirectory(tmp_path / "in", "behavior_log")
    cart_event = (1, 1, 1, "cart", MIDNIGHT)
    build_job = partial(
        users.abandoned_carts_job, spark, input_dir.source, tmp_path / "out"
    )
    job = run_batches(build_job, input_dir, [[], [(1, *cart_event)]])
    input_dir.deliver([(2, *cart_event)])
    job.catch_up()
    assert [to_multiset(job.read(name), "seq") for name in ("carts", "late")] == [
        to_multiset([(1,)]),
        to_multiset([(2,)]),
    ]


def test_batch_analyses_do_not_overflow_on_extreme_timestamps(spark, either_plan):
    timestamps = PROCESSED_TIMESTAMPS + INT64_EXTREMES
    views_df = create_log_df(
        spark, "behavior_log", [(1, 7, 1, "pv", ts) for ts in timestamps]
    )
    assert to_multiset(item_analyses.hot_items(views_df, WINDOW)) == to_multiset(
        brute_force.ranking(expected_counts(7), 5)
    )
    assert (
        item_analyses.item_reports(item_analyses.trending_items(views_df, WINDOW))
        .toArrow()
        .num_rows
        == 16
    )

    clicks_df = create_log_df(
        spark, "ad_click_log", [(1, 2, "p", "c", ts) for ts in timestamps]
    )
    assert (
        len(
            ad_analyses.with_window_label(
                ad_analyses.clicks_by_province(clicks_df, WINDOW)
            ).collect()
        )
        == 16
    )

    rows = numbered([(1, "", "fail", ts) for ts in timestamps for _ in range(3)])
    failures_df = create_log_df(spark, "login_log", [row[1:] for row in rows])
    pair_counts = (
        len(brute_force.find_failure_pairs(rows, by_arrival=by_arrival))
        for by_arrival in (True, False)
    )
    assert to_multiset(login_analyses.compare_detectors(failures_df)) == to_multiset(
        [(1, len(PROCESSED_TIMESTAMPS), *pair_counts)]
    )

    orders_df = create_log_df(
        spark,
        "order_log",
        [(1, "create", "", INT64_EXTREMES[1]), (1, "pay", "x", INT64_EXTREMES[0])],
    )
    assert to_multiset(order_analyses.pay_status(orders_df), "result") == to_multiset(
        [("timeout",)]
    )
    assert to_multiset(
        order_analyses.order_anomalies(orders_df), "kind"
    ) == to_multiset([("pay_after_timeout",)])
