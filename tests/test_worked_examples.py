"""Edge-case tests for each analysis, using small synthetic inputs and hand-computed expected results."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from clickloom.analyses import (
    ads,
    audits,
    items,
    logins,
    marketing,
    orders,
    pages,
    risk,
    users,
)
from clickloom.functions.times import DAY, HOUR, SlidingWindow
from clickloom.plans.catalog import QUERIES
from clickloom.sources.tables import table_path
from tests.support import (
    MIDNIGHT,
    create_arrow_table,
    to_multiset,
    create_log_df,
    numbered,
)

EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)
DAY_MS = DAY * 1000


def make_behavior_df(spark, rows):
    """Create a ``behavior_log`` DataFrame from ``(user, item, category, behavior, second)`` tuples."""
    return create_log_df(spark, "behavior_log", rows)


def make_views_df(spark, rows):
    """Create a ``behavior_log`` DataFrame of page views from ``(item, second)`` tuples."""
    return make_behavior_df(
        spark, [(1, item, 1, "pv", second) for item, second in rows]
    )


def make_requests_df(spark, rows):
    """Create a ``page_requests`` DataFrame of GET requests from ``(ip, millis, url)`` tuples."""
    return create_log_df(
        spark,
        "page_requests",
        [(ip, "-", millis, "GET", url) for ip, millis, url in rows],
    )


def order_log(spark, rows):
    """Create an ``order_log`` DataFrame from ``(order, event_type, second)`` tuples."""
    return create_log_df(
        spark,
        "order_log",
        [(order, event_type, "", second) for order, event_type, second in rows],
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(name, numbered(rows)), table_path(data_dir, name)
        )
    return str(data_dir)


def test_items_are_ranked_per_category_and_share_denominator_includes_unranked_items(
    spark,
):
    rows = [
        (1, item, category, "pv", 9)
        for item, category in [(3, 1), (3, 1), (2, 1), (1, 1), (3, 2), (3, None)]
    ]
    rows += [(1, None, 1, "pv", 9), (1, 2, 1, "PV", 9), (None, 2, 1, "pv", 10)]
    ranking_df = items.hot_items_per_category(
        make_behavior_df(spark, rows), SlidingWindow(10, 10), top=2
    )
    assert to_multiset(ranking_df) == to_multiset(
        [
            (10, 1, 1, 3, 2, 0.5),
            (10, 1, 2, 1, 1, 0.25),
            (10, 2, 1, 3, 1, 1),
            (20, 1, 1, 2, 1, 1),
        ]
    )


def test_streak_ends_when_item_leaves_top_n_or_window_is_empty(spark):
    rows = [
        (5, 0),
        (5, 0),
        (5, 10),
        (1, 10),
        (5, 20),
        (1, 20),
        (2, 20),
        (5, 30),
        (5, 50),
    ]
    streaks_df = items.hot_item_streaks(
        make_views_df(spark, rows), SlidingWindow(10, 10), top=2
    )
    expected = [(5, 10, 20, 2, 1, 2), (5, 40, 40, 1, 1, 1), (5, 60, 60, 1, 1, 1)]
    assert to_multiset(streaks_df) == to_multiset(
        [*expected, (1, 20, 30, 2, 1, 1), (2, 30, 30, 1, 2, 1)]
    )


def test_trending_items_require_view_count_growth(spark):
    rows = [
        (1, 0),
        (1, 9),
        (2, 9),
        (1, 10),
        (1, 10),
        (2, 10),
        (2, 19),
        (3, 19),
        (3, 20),
    ]
    trending_df = items.trending_items(
        make_views_df(spark, rows), SlidingWindow(10, 10)
    )
    assert to_multiset(trending_df) == to_multiset(
        [(10, 1, 1, 2, 0), (10, 2, 2, 1, 0), (20, 1, 2, 2, 1), (20, 2, 3, 1, 0)]
    )


def test_related_items_require_two_shared_viewers_one_of_which_may_be_a_crawler(
    spark, either_plan
):
    items_by_user = {
        9: [1, 2, 3, 4, 5],
        1: [1, 1, 2, 3],
        2: [1, 2],
        3: [4],
        4: [5, None],
        None: [4, 5],
    }
    rows = [
        (user, item, None, "pv", None)
        for user, viewed_items in items_by_user.items()
        for item in viewed_items
    ] + [(3, 5, 1, "buy", 0)]
    related_df = items.related_items(make_behavior_df(spark, rows), top=1)
    assert to_multiset(related_df) == to_multiset(
        [(1, 1, 2, 3, 1.0), (2, 1, 1, 3, 1.0), (3, 1, 1, 2, 2 / 3)]
    )


def test_late_request_is_dropped_from_windows_closed_by_any_earlier_row(spark):
    rows = [
        ("", "-", millis, method, "/")
        for millis, method in [(4999, "GET"), (64_999, "POST"), (0, "GET")]
    ]
    rows += [
        ("", "-", 65_000, "POST", "/"),
        ("", "-", 0, "GET", "/"),
        ("", "-", None, "GET", "/"),
    ]
    assert to_multiset(
        pages.views_lost_to_lateness(
            create_log_df(spark, "page_requests", rows), SlidingWindow(10, 5)
        )
    ) == to_multiset([(5, 2, 1), (10, 3, 0)])


SESSION_REQUESTS = [
    *(
        ("x", millis, url)
        for millis, url in [
            (0, "/a"),
            (10**6, "/a"),
            (2 * 10**6, "/static/s"),
            (2_800_000, "/b"),
        ]
    ),
    *(
        ("y", millis, url)
        for millis, url in [(5, "/a"), (5, "/c"), (1_800_006, "/a"), (1_800_007, "/b")]
    ),
    *((None, millis, url) for millis, url in [(0, "/b"), (1, "/c")]),
]


def test_page_transitions_exclude_assets_reloads_and_gaps_over_30_minutes(spark):
    assert to_multiset(
        pages.page_transitions(make_requests_df(spark, SESSION_REQUESTS))
    ) == to_multiset([("/a", "/b", 2, 2 / 3), ("/a", "/c", 1, 1 / 3)])


def test_pagerank_follows_transitions_and_redistributes_dangling_node_scores_evenly(
    spark,
):
    transition_probs = {"/a": 0, "/b": 2 / 3, "/c": 1 / 3}
    scores = dict.fromkeys(transition_probs, 1 / 3)
    for _ in range(3):
        base_score = 0.05 + 0.85 * (scores["/b"] + scores["/c"]) / 3
        scores = {
            url: base_score + 0.85 * scores["/a"] * prob
            for url, prob in transition_probs.items()
        }
    assert dict(
        pages.page_importance(
            make_requests_df(spark, SESSION_REQUESTS), iterations=3
        ).collect()
    ) == pytest.approx(scores)


def test_session_is_assigned_to_start_date_and_bounces_ignore_reloads(
    spark, either_plan
):
    page_views = [
        (-1, "/a"),
        (1_799_999, "/b"),
        (1_799_999, "/a"),
        (1_799_999, "/c"),
        (3_600_000, "/b"),
        (3_600_001, "/b"),
    ]
    rows = [
        ("x", MIDNIGHT * 1000 + millis, url)
        for millis, url in [*page_views, (3_600_002, "/static/s")]
    ]
    expected_first_session = [
        (EVE, "/a", 1, 1, 0, 0, 0.0),
        (EVE, "/b", 1, 0, 0, 0, None),
        (EVE, "/c", 1, 0, 1, 0, None),
    ]
    assert to_multiset(
        pages.entries_and_exits(make_requests_df(spark, rows))
    ) == to_multiset([*expected_first_session, (NEW_YEAR, "/b", 1, 1, 1, 1, 1.0)])


def test_view_then_buy_requires_consecutive_events_under_900_seconds_apart(spark):
    journeys = {
        1: [(7, "pv", 0), (7, "buy", 899)],
        2: [(7, "pv", 0), (7, "buy", 900)],
        3: [(7, "pv", 0), (None, None, 1), (7, "buy", 2)],
        4: [
            (7, "buy", 0),
            (7, "pv", 0),
            (8, "buy", 1),
            (None, "pv", 2),
            (None, "buy", 3),
        ],
    }
    rows = [
        (user, item, 1, event_type, second)
        for user, events in journeys.items()
        for item, event_type, second in events
    ]
    assert to_multiset(
        users.view_then_buy(make_behavior_df(spark, rows))
    ) == to_multiset([(20, 10, 1, 7, 0, 899)])


def test_abandoned_carts_exclude_all_carts_purchased_within_an_hour(spark):
    events = [
        (7, "cart", 0),
        (7, "cart", 1),
        (7, "cart", 1),
        (8, "cart", 1),
        (7, "buy", 3600),
        (7, "cart", 3600),
    ]
    abandoned_df = users.abandoned_carts(
        make_behavior_df(
            spark,
            [(1, item, 1, event_type, second) for item, event_type, second in events],
        )
    )
    assert to_multiset(abandoned_df) == to_multiset(
        [(10, 1, 7, 0, 3600), (40, 1, 8, 1, 3601), (60, 1, 7, 3600, 7200)]
    )


def test_hourly_traffic_counts_null_users_in_views_but_not_visitors(spark):
    views = [
        (1, 0),
        (1, 3599),
        (None, 5),
        (1, 3600),
        (2, 3600),
        (None, 3 * HOUR),
        (3, None),
    ]
    rows = [(user, None, None, "pv", second) for user, second in views] + [
        (2, 1, 1, "buy", 0)
    ]
    expected = [(HOUR, 3, 1, 1, 1), (2 * HOUR, 2, 2, 1, 2), (4 * HOUR, 1, 0, 0, 2)]
    assert to_multiset(
        users.hourly_traffic(make_behavior_df(spark, rows))
    ) == to_multiset(expected)


def test_purchase_funnel_counts_only_steps_completed_in_order(spark):
    journeys = [
        "pv fav buy cart",
        "cart pv buy",
        "pv buy cart",
        "cart buy",
        "pv pv",
        "cart pv buy fav",
    ]
    rows = [
        (user, None, 1, event_type, 0)
        for user, journey in enumerate(journeys)
        for event_type in journey.split()
    ]
    assert to_multiset(
        users.purchase_funnel(make_behavior_df(spark, [*rows, (4, 1, 2, "cart", 9)]))
    ) == to_multiset([(1, 5, 3, 1, 0.2)])


def test_retention_cohorts_split_at_local_midnight(spark):
    activity = [(1, -1), (1, 0), (1, 0), (2, -DAY), (2, DAY), (3, 0), (None, 0)]
    retention_df = users.user_retention(
        make_behavior_df(
            spark, [(user, 1, 1, None, MIDNIGHT + time) for user, time in activity]
        )
    )
    assert to_multiset(retention_df) == to_multiset(
        [
            (EVE, 0, 2, 2, 1),
            (EVE, 1, 1, 2, 0.5),
            (EVE, 2, 1, 2, 0.5),
            (NEW_YEAR, 0, 1, 1, 1),
        ]
    )


def test_channel_event_gaps_include_zeros_and_do_not_cross_hour_boundaries(spark):
    events = [
        ("a", 0),
        ("a", 0),
        (None, 10),
        ("b", 35),
        ("b", 3_599_999),
        ("c", 3_600_000),
    ]
    events_df = create_log_df(
        spark,
        "marketing_events",
        [(user, None, "store", millis) for user, millis in events],
    )
    expected = [
        ("store", HOUR, 5, 2, 17.5, 3_599_964),
        ("store", 2 * HOUR, 1, 1, None, None),
    ]
    assert to_multiset(marketing.channel_window_profile(events_df)) == to_multiset(
        expected
    )


def test_channel_funnel_counts_stages_independently(spark):
    events = [
        ("a", "view", -1),
        ("a", "view", -1),
        ("b", "install", -1),
        ("c", "install", -1),
        (None, "view", -1),
    ]
    rows = [
        (user, event_type, "store", MIDNIGHT * 1000 + millis)
        for user, event_type, millis in [*events, ("a", "update", 0)]
    ]
    funnel_df = marketing.marketing_funnel_by_channel(
        create_log_df(spark, "marketing_events", rows)
    )
    assert to_multiset(funnel_df) == to_multiset(
        [(EVE, "store", 1, 0, 2, 0, 2.0), (NEW_YEAR, "store", 0, 0, 0, 0, None)]
    )


def test_install_attribution_uses_one_day_lookback_and_falls_back_to_install_channel(
    spark,
):
    journey = [
        ("view", "old", 0),
        ("view", "x", 1),
        ("view", "x", 2),
        ("view", "x", 2),
        ("view", "y", DAY_MS),
    ]
    journey += [
        ("install", "z", DAY_MS),
        ("view", "after", DAY_MS),
        ("install", "again", DAY_MS + 1),
    ]
    rows = [("a", *event) for event in journey]
    rows += [(user, "install", "z", 0) for user in ("b", marketing.ANONYMOUS_USER)]
    attribution_df = marketing.install_attribution(
        create_log_df(spark, "marketing_events", rows)
    )
    assert to_multiset(attribution_df) == to_multiset(
        [("x", 1, 0, 0.75), ("y", 0, 1, 0.25), ("z", 1, 1, 1.0)]
    )


def test_uninstall_matches_all_installs_in_preceding_24_hours(spark):
    installs = [
        ("install", "x", 0),
        ("install", "x", 1),
        ("install", "y", 1),
        ("install", None, 1),
    ]
    rows = [
        ("a", *event)
        for event in [*installs, ("uninstall", None, DAY_MS), ("install", "z", DAY_MS)]
    ]
    rates_df = marketing.quick_uninstalls(
        create_log_df(spark, "marketing_events", rows)
    )
    assert to_multiset(rates_df) == to_multiset(
        [("x", 2, 1, 0.5), ("y", 1, 1, 1.0), ("z", 1, 0, 0.0)]
    )


def test_ad_ranking_counts_null_province_clicks_toward_cap(spark):
    clicks = [
        (1, 5, None, -9),
        (1, 5, "p", -8),
        (1, 5, "p", -7),
        (1, 6, "p", -1),
        (2, 6, "p", -1),
        (2, 7, "p", -1),
    ]
    rows = [
        (user, ad, province, "", MIDNIGHT + time)
        for user, ad, province, time in [*clicks, (1, 5, "p", 0)]
    ]
    ranking_df = ads.top_ads_by_province(
        create_log_df(spark, "ad_click_log", rows), top=2, cap=2
    )
    assert to_multiset(ranking_df) == to_multiset(
        [(EVE, "p", 1, 6, 2, 2), (EVE, "p", 2, 5, 1, 1), (NEW_YEAR, "p", 1, 5, 1, 1)]
    )


def test_purchase_is_attributed_to_last_allowed_click_within_an_hour(spark):
    clicks_df = create_log_df(
        spark,
        "ad_click_log",
        [(1, ad, "", "", second) for ad, second in [(5, 100), (6, 100), (5, 200)]],
    )
    purchases = [(1, 99), (1, 100), (1, 3699), (1, 3700), (2, 100)]
    purchases_df = make_behavior_df(
        spark, [(user, 1, 1, "buy", second) for user, second in purchases]
    )
    assert to_multiset(
        ads.click_attribution(clicks_df, purchases_df, cap=1)
    ) == to_multiset([(5, 1, 0, 0), (6, 1, 2, 1)])


def test_late_login_goes_to_side_output_and_does_not_break_failure_pair(
    spark, tmp_path
):
    attempts = [(1, "fail", 6), (2, "fail", 7), (None, "", 10), (1, "success", 6)]
    attempts += [(1, "fail", 7), (2, None, 7), (2, "fail", 8)]
    data_dir = write_tables(
        tmp_path,
        login_log=[
            (user, "", event_type, second) for user, event_type, second in attempts
        ],
    )
    assert to_multiset(
        QUERIES["login_pairs_late_dropped"](spark, data_dir, f"{data_dir}/out")
    ) == to_multiset([(50, 1, 6, 7)])
    assert to_multiset(spark.read.parquet(f"{data_dir}/out/label=late")) == to_multiset(
        [(40, 1, "", "success", 6)]
    )


def test_login_detectors_differ_on_out_of_order_events_and_two_second_boundary(spark):
    failure_times_by_user = {1: [0, 1, 2], 2: [0, 2, 2], 3: [50, 0], 4: [0, 2]}
    rows = [
        (user, "", "fail", second)
        for user, seconds in failure_times_by_user.items()
        for second in seconds
    ]
    rows += [(5, "", "fail", 0), (5, "", "success", 9), (5, "", "fail", 1)]
    counts_df = logins.compare_detectors(create_log_df(spark, "login_log", rows))
    assert to_multiset(counts_df) == to_multiset(
        [(1, 1, 2, 2), (2, 1, 1, 1), (3, 0, 1, 0), (5, 0, 0, 1)]
    )


def test_password_spray_detection_counts_distinct_users_per_window(spark):
    failures = [
        (1, "x", 0),
        (1, "x", 5),
        (2, "x", 9),
        (3, "x", 10),
        (None, "x", 5),
        (1, "y", 0),
        (1, "y", 1),
    ]
    rows = [
        (user, ip, "fail", second)
        for user, ip, second in [*failures, (1, "", 0), (2, "", 0)]
    ]
    attempts_df = create_log_df(spark, "login_log", [*rows, (2, "y", "success", 0)])
    flagged_ips_df = logins.spray_addresses(
        attempts_df, SlidingWindow(10, 5), min_users=2
    )
    assert to_multiset(flagged_ips_df) == to_multiset(
        [("x", 10, 2, 3), ("x", 15, 3, 3)]
    )


def test_late_order_events_change_status_but_events_at_watermark_are_not_late(spark):
    rows = [(1, "create", 0), (2, "create", 0), (4, "create", 0), (None, "cancel", 899)]
    rows += [(1, "pay", 898), (2, "pay", 899)]
    changed_df = orders.verdicts_changed_by_lateness(
        order_log(spark, [*rows, (3, "create", 5), (4, "pay", 900)])
    )
    assert to_multiset(changed_df) == to_multiset(
        [(10, 1, "paid", "timeout"), (70, 3, "timeout", "missed")]
    )


def test_detects_each_order_anomaly_type(spark):
    histories = {
        1: [("pay", "a", 5), ("pay", "b", 6)],
        2: [("pay", "a", 5), ("create", "", 5)],
        3: [("create", "", 0), ("create", "", 800), ("pay", "a", 900)],
        4: [
            ("create", "", 0),
            ("pay", "a", 899),
            ("pay", "a", 900),
            ("pay", "", 901),
            ("pay", None, 902),
        ],
        5: [("create", "", 0)],
    }
    rows = [(order, *event) for order, events in histories.items() for event in events]
    anomalies_df = orders.order_anomalies(create_log_df(spark, "order_log", rows))
    expected = [
        (1, "pay_without_create", 5),
        (1, "paid_twice", 5),
        (2, "pay_before_create", 5),
    ]
    assert to_multiset(anomalies_df) == to_multiset(
        [*expected, (3, "pay_after_timeout", 900)]
    )


def test_hourly_wait_stats_include_only_orders_paid_before_timeout(spark):
    wait_times = enumerate([0, 10, 31, 899, 900])
    rows = [
        row
        for order, wait in wait_times
        for row in [(order, "create", 3599), (order, "pay", 3599 + wait)]
    ]
    hourly_df = orders.pay_hourly(order_log(spark, [*rows, (9, "create", 3600)]))
    assert to_multiset(hourly_df) == to_multiset(
        [(HOUR, 5, 4, 1, 0.2, 235.0, 20.5), (2 * HOUR, 1, 0, 1, 1.0, None, None)]
    )


def test_order_is_open_until_payment_or_deadline_exclusive(spark):
    rows = [
        (1, "create", 0),
        (1, "create", 0),
        (2, "create", 1),
        (2, "pay", 180),
        (3, "create", 60),
        (3, "pay", 60),
    ]
    expected = Counter([*range(0, 900, 60), 60, 120])
    assert to_multiset(
        orders.open_orders_backlog(order_log(spark, rows))
    ) == to_multiset(list(expected.items()))


def test_reconciliation_partitions_output_by_match_status(spark, tmp_path):
    order_events = [
        (2, "pay", "a", 9),
        (1, "pay", "a", 5),
        (3, "pay", "b", 5),
        (4, "create", "c", 5),
        (5, "pay", "", 5),
    ]
    receipts = [
        ("a", "card", 10**6),
        ("a", "cash", 10**6),
        ("B", "card", 5),
        ("b", "card", None),
        (None, "card", 5),
    ]
    data_dir = write_tables(tmp_path, order_log=order_events, receipt_log=receipts)
    expected = {
        "matched": ("a", 1, 5, "card", 10**6, 2, 2),
        "no_receipt": ("b", 3, 5, None, None, 1, 0),
        "no_payment": ("B", None, None, "card", 5, 0, 1),
    }
    result_df = QUERIES["pay_receipt_reconciliation"](
        spark, data_dir, f"{data_dir}/out"
    )
    assert to_multiset(result_df) == to_multiset(
        [(*row, status) for status, row in expected.items()]
    )
    for status, row in expected.items():
        assert to_multiset(
            spark.read.parquet(f"{data_dir}/out/status={status}")
        ) == to_multiset([row])


def test_user_risk_joins_click_warnings_failure_pairs_and_purchases_by_local_date(
    spark,
):
    clicks_df = create_log_df(
        spark,
        "ad_click_log",
        [(1, 5, "", "", MIDNIGHT - 1)] * 101 + [(2, 5, "", "", MIDNIGHT)] * 100,
    )
    failures_df = create_log_df(
        spark,
        "login_log",
        [(1, "", "fail", MIDNIGHT + second) for second in (-1, 0, 2)],
    )
    purchases_df = make_behavior_df(
        spark, [(user, 1, 1, "buy", MIDNIGHT) for user in (1, 1, 2)]
    )
    assert to_multiset(
        risk.user_risk_daily(clicks_df, failures_df, purchases_df)
    ) == to_multiset([(1, EVE, 1, 0, 0), (1, NEW_YEAR, 0, 1, 2)])


def test_disorder_audit_distinguishes_out_of_order_from_late_events(spark):
    attempts_df = create_log_df(
        spark,
        "login_log",
        [(None, "", "", second) for second in (None, 10, 10, 7, 6, 11)],
    )
    assert to_multiset(
        audits.disorder_audit(attempts_df, "login_log", 3)
    ) == to_multiset([("login_log", 6, 1, 2, 1, 4000)])
    null_timestamp_df = make_requests_df(spark, [("", None, "/")])
    assert to_multiset(
        audits.disorder_audit(null_timestamp_df, "pages", 60)
    ) == to_multiset([("pages", 1, 1, 0, 0, None)])
