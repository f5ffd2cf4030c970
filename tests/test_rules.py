"""Batch tests for the login failure, order payment and click cap rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.analyses import ads, audits, logins, orders
from clickloom.operators.bursts import detect_bursts
from tests import brute_force
from tests.support import MIDNIGHT, to_multiset, create_df, create_log_df

# Each case: events in arrival order (F3 = failure at second 3), then the expected bursts, pairs by arrival and pairs by event time.
LOGIN_CASES = [
    ("F0 F1", [], [(0, 1)], [(0, 1)]),
    ("F0 F2", [], [], []),
    ("F0 F1 F2", [(0, 2)], [(0, 1), (1, 2)], [(0, 1), (1, 2)]),
    ("F0 S0 F1", [], [], []),
    ("F0 F1 F1 S2", [], [(0, 1), (1, 1)], [(0, 1), (1, 1)]),
    ("F0 F2 F3 F4", [], [(2, 3), (3, 4)], [(2, 3), (3, 4)]),
    ("F2 F0", [], [(2, 0)], []),
    ("F0 F1 S3 F2", [(0, 2)], [(0, 1)], [(0, 1), (1, 2)]),
]


@pytest.mark.parametrize(
    ("rule", "column"),
    [
        (logins.failure_bursts, 1),
        (logins.failure_pairs_by_arrival, 2),
        (logins.failure_pairs_by_event_time, 3),
    ],
)
def test_login_rules_on_worked_examples(spark, rule, column):
    events = [
        (user, "", "fail" if event[0] == "F" else "success", int(event[1:]))
        for user, case in enumerate(LOGIN_CASES)
        for event in case[0].split()
    ]
    expected = [
        (user, *times)
        for user, case in enumerate(LOGIN_CASES)
        for times in case[column]
    ]
    assert to_multiset(
        rule(create_log_df(spark, "login_log", events)),
        "user_id",
        "first_time",
        "last_time",
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("duration", "threshold", "block_length"),
    [(2, 2, 3600), (2, 2, 4), (9, 5, 1), (0, 1, 5)],
)
def test_bursts_match_brute_force_for_any_block_length(
    spark, split_hot_keys, duration, threshold, block_length
):
    consecutive_failures = [
        (10**6 + second, 1, "", "fail", MIDNIGHT - 100 + second)
        for second in range(200)
    ]
    rows = (
        brute_force.random_logins(duration + block_length, odd=True)
        + consecutive_failures
    )
    events_df = logins.select_login_attempts(create_df(spark, "login_log", rows))
    expected = brute_force.find_failure_bursts(rows, duration, threshold)
    bursts_df = detect_bursts(
        events_df, ["user_id"], col("failed"), duration, threshold, block_length
    )
    assert expected and to_multiset(bursts_df) == to_multiset(expected)


def test_failure_pairs_match_brute_force(spark, either_plan):
    rows = brute_force.random_logins(1, odd=True)
    events_df = create_df(spark, "login_log", rows)
    assert to_multiset(
        logins.failure_pairs_by_event_time(events_df).drop("msg")
    ) == to_multiset(brute_force.find_failure_pairs(rows))
    expected_by_arrival = brute_force.find_failure_pairs(rows, by_arrival=True)
    assert to_multiset(
        logins.failure_pairs_by_arrival(events_df).drop("msg")
    ) == to_multiset(expected_by_arrival)


def test_order_statuses_on_worked_examples(spark):
    histories = {
        1: "create:0 pay:899",
        2: "create:0 pay:900",
        3: "create:0 PAY:1",
        4: "create:0 modify:1 pay:2 pay:3",
        5: "create:0 create:1 pay:2",
        6: "pay:5 create:5",
        7: "pay:0",
        8: "pay:9 create:5",
    }
    events = (
        (order, *event.split(":"))
        for order, history in histories.items()
        for event in history.split()
    )
    statuses_df = orders.pay_status(
        create_log_df(
            spark,
            "order_log",
            [(order, event_type, "", int(time)) for order, event_type, time in events],
        )
    )
    expected_paid = [
        (order, time, "payed successfully")
        for order, time in [(1, 899), (4, 2), (5, 2), (5, 2), (8, 9)]
    ]
    expected_timeouts = [
        (2, 900, "timeout"),
        (3, None, "timeout"),
        (6, None, "timeout"),
    ]
    assert to_multiset(statuses_df, "order_id", "pay_time", "result") == to_multiset(
        expected_paid + expected_timeouts
    )


def test_order_statuses_match_brute_force(spark, either_plan):
    rows = brute_force.random_orders(1)
    statuses_df = orders.pay_status(create_df(spark, "order_log", rows), limit=10)
    assert to_multiset(statuses_df, "seq", "order_id", "result") == to_multiset(
        brute_force.compute_order_statuses(rows, limit=10)
    )


def test_click_cap_warns_once_and_resets_per_ad_and_day(spark):
    clicks = [(1, 1, MIDNIGHT - 1)] * 5 + [(1, 2, MIDNIGHT - 1)] * 2
    clicks += [(1, 1, MIDNIGHT), (None, 1, MIDNIGHT), (1, 1, None)]
    clicks_df = create_log_df(
        spark, "ad_click_log", [(user, ad, "", "", time) for user, ad, time in clicks]
    )
    rows = ads.route_clicks(clicks_df, cap=2).orderBy("seq").collect()
    routes = [row.route for row in rows]
    assert (
        routes
        == ["passed"] * 2
        + ["warning"]
        + ["dropped"] * 2
        + ["passed"] * 3
        + ["invalid"] * 2
    )
    assert [row.msg for row in rows if row.msg] == ["Click ad over 2 times today."]
    assert [row.day for row in rows[-4:]] == [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 1),
        None,
    ]


def test_click_numbers_match_brute_force(spark, either_plan):
    rows = brute_force.random_clicks(1)
    clicks_df = create_df(spark, "ad_click_log", rows)
    click_numbers = brute_force.number_clicks(rows)
    assert (
        dict(ads.route_clicks(clicks_df).select("seq", "click_no").collect())
        == click_numbers
    )
    assert to_multiset(
        ads.filter_allowed_clicks(clicks_df, cap=9), "seq"
    ) == to_multiset([(seq,) for seq in click_numbers if click_numbers[seq] <= 9])


def test_click_cap_is_enforced_when_too_large_for_pre_shuffle_limit(
    spark, split_hot_keys
):
    clicks_df = create_log_df(spark, "ad_click_log", [(1, 1, "", "", MIDNIGHT)] * 1500)
    assert tuple(
        ads.filter_allowed_clicks(clicks_df, cap=1200)
        .agg(count("*"), F.max("seq"))
        .first()
    ) == (1200, 12_000)


def test_cap_reports_return_zero_counts_without_valid_clicks(spark):
    clicks_df = create_log_df(spark, "ad_click_log", [(None, 1, "", "", MIDNIGHT)])
    assert to_multiset(ads.cap_sweep(clicks_df, caps=(1, 2))) == to_multiset(
        [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
    )
    assert to_multiset(ads.cap_impact(clicks_df)) == to_multiset(
        [("all", None, None, 0, 0, 0)]
    )


def test_offset_audit_detects_gaps_across_blocks(spark):
    offsets = [(0, 5), (0, 5), (0, 6), (0, 9), (0, 200_000), (0, 200_002), (1, 3)]
    audit_df = audits.topic_offset_audit(
        create_df(spark, "msg_partition long, msg_offset long", offsets)
    )
    assert to_multiset(audit_df) == to_multiset(
        [(0, 5, 200_003, 5, 1, 199_993, 199_990), (1, 3, 4, 1, 0, 0, 0)]
    )
