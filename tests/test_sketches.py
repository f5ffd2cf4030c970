"""Tests for the approximate analyses and jobs, mostly on edge-case inputs small enough to give exact results."""

from datetime import date
from functools import partial

from clickloom.analyses import ads, items, orders, pages
from clickloom.functions.times import SlidingWindow
from clickloom.jobs.marketing import channel_reach_job
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    InputDirectory,
    to_multiset,
    create_df,
    create_log_df,
    split_and_run_batches,
)

WINDOW = SlidingWindow(77, 11)


def count_visits_and_users(visits):
    """Count visits and distinct users per key and window from ``(key, user, second)`` tuples."""
    users_by_group = {}
    for key, user, second in visits:
        for window_end in brute_force.window_ends(second, WINDOW):
            users_by_group.setdefault((key, window_end), []).append(user)
    return [
        (*group, len(users), len(set(users))) for group, users in users_by_group.items()
    ]


def test_category_visitors_match_brute_force(spark):
    rows = brute_force.random_log(
        1,
        300,
        [[0, 0, 0, -1, 2**62, None], [1, None], [1, 2, None], ["pv", "pv", "PV"]],
    )
    views = [
        (row[3], row[1], row[5])
        for row in rows
        if row[4] == "pv" and None not in (row[1], row[3])
    ]
    assert to_multiset(
        items.approx_category_visitors(create_df(spark, "behavior_log", rows), WINDOW)
    ) == to_multiset(count_visits_and_users(views))


def test_channel_reach_matches_brute_force_and_counts_empty_user_id(spark, tmp_path):
    rows = brute_force.random_log(
        2,
        300,
        [["a", "A", "", None], ["view", "Uninstall", "uninstall"], ["x", "", None]],
    )
    input_dir = InputDirectory(tmp_path / "in", "marketing_events")
    build_job = partial(
        channel_reach_job, spark, input_dir.source, tmp_path / "out", WINDOW, disorder=3
    )
    job = split_and_run_batches(
        build_job, input_dir, [(*row[:-1], row[-1] * 1000) for row in rows]
    )
    valid_visits = [
        (row[3], row[1], row[4])
        for row in rows
        if row[2] != "uninstall" and None not in row
    ]
    assert to_multiset(job.read("reach")) == to_multiset(
        count_visits_and_users(valid_visits)
    )


def test_cumulative_ad_reach_counts_returning_users_once(spark):
    clicks = [(1, -1), (1, -1), (2, -1), (None, -1), (1, 0), (3, 0), (1, 2 * 86400)]
    clicks_df = create_log_df(
        spark,
        "ad_click_log",
        [(user, 7, None, None, MIDNIGHT + second) for user, second in clicks],
    )
    expected = [
        (7, date(2024, 12, 31), 2, 2),
        (7, date(2025, 1, 1), 2, 3),
        (7, date(2025, 1, 3), 1, 3),
    ]
    assert to_multiset(
        ads.estimate_reach_from_sketches(ads.build_daily_audience_sketches(clicks_df))
    ) == to_multiset(expected)


def test_wait_percentiles_include_overdue_payments_and_exclude_unpaid_orders(spark):
    create_events = [
        (order, "create", "", MIDNIGHT - 1) for order in [*range(1, 121), None]
    ]
    pay_events = [
        (order, "pay", None, MIDNIGHT - 1 + 100 * order) for order in range(1, 101)
    ] + [(101, "pay", "", None)]
    expected = [
        (date(2024, 12, 31), percentile, 100, 100 * percentile)
        for percentile in (50, 90, 95, 99)
    ]
    assert to_multiset(
        orders.approx_wait_percentiles(
            create_log_df(spark, "order_log", create_events + pay_events)
        )
    ) == to_multiset(expected)


def test_detects_heavy_hitter_urls_when_cardinality_exceeds_sketch_size(spark):
    url_expr = "CASE WHEN id % 200 = 0 THEN '/heavy' WHEN id % 300 = 1 THEN '/light' ELSE concat('/', id) END AS url"
    requests_df = spark.range(300_000).selectExpr(
        url_expr, "'GET' AS method", "0L AS epoch_ms"
    )
    [(_, heavy_url, estimated_count, total)] = pages.approx_heavy_urls(
        requests_df
    ).collect()
    assert (heavy_url, total) == ("/heavy", 300_000) and abs(
        estimated_count - 1500
    ) <= 300
