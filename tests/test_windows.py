"""Tests for sliding window counts, rankings and reports."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from clickloom.analyses import items, marketing, pages
from clickloom.functions.times import SlidingWindow, format_utc_label
from clickloom.operators.ranking import sliding_top_n, top_n
from clickloom.operators.windows import (
    sliding_aggregate,
    sliding_counts,
    to_spans,
    trailing_counts,
)
from tests import brute_force
from tests.support import MIDNIGHT, to_multiset, create_df, create_log_df

EVENT_SCHEMA = "key string, second bigint"
WINDOWS = [SlidingWindow(60, 5), SlidingWindow(35, 7), SlidingWindow(10, 10)]


def make_long_tail_events(seed, count=3000):
    """Generate skewed events before and after the Unix epoch, with a long gap and a top key that changes over time."""
    rng = random.Random(seed)
    seconds = (rng.choice([-100, 5000]) + rng.randint(0, 200) for _ in range(count))
    return [
        (f"k{int(rng.paretovariate(0.7)) + second // 90 % 2}", second)
        for second in seconds
    ] + [("alone", 900)]


@pytest.mark.parametrize("window", [*WINDOWS, SlidingWindow(3000, 2)], ids=str)
def test_sliding_counts_match_brute_force(spark, window):
    events = make_long_tail_events(1, count=200)
    expected = [
        (*group, count)
        for group, count in brute_force.window_counts(events, window).items()
    ]
    assert to_multiset(
        sliding_counts(
            create_df(spark, EVENT_SCHEMA, events), ["key"], "second", window
        )
    ) == to_multiset(expected)


def test_sliding_counts_match_builtin_window(spark):
    events_df = create_df(spark, EVENT_SCHEMA, make_long_tail_events(2, count=200))
    builtin_counts_df = events_df.groupBy(
        F.window(timestamp_seconds("second"), "60 seconds", "5 seconds"), "key"
    ).count()
    expected_df = builtin_counts_df.select(unix_seconds("window.end"), "key", "count")
    assert to_multiset(
        sliding_counts(events_df, ["key"], "second", SlidingWindow(60, 5))
    ) == to_multiset(expected_df)
    assert to_multiset(
        sliding_aggregate(
            events_df, ["key"], "second", SlidingWindow(60, 5), n=(F.count("*"), F.sum)
        )
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_ranking_matches_brute_force(spark, either_plan, window):
    events = make_long_tail_events(3)
    spans_df = to_spans(
        create_df(spark, EVENT_SCHEMA, events), ["key"], "second", window
    )
    expected = brute_force.ranking(brute_force.window_counts(events, window), 2)
    assert to_multiset(sliding_top_n(spans_df, "key", window, 2)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_ranking_with_truncated_spans_matches_brute_force(
    spark, split_hot_keys, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "clickloom.operators.ranking.MAX_BROADCAST_CONTENDERS", broadcast_limit
    )
    rng = random.Random(4)
    window = SlidingWindow(60, 5)
    spans = []
    for key, second in make_long_tail_events(4):
        window_ends = brute_force.window_ends(second, window)[
            rng.choice([0, 0, 4]) : rng.choice([12, 12, 7])
        ]
        spans.append((key, window_ends[0], window_ends[-1], 1))
    counts = Counter(
        (end, key)
        for key, first_end, last_end, _ in spans
        for end in range(first_end, last_end + 1, 5)
    )
    ranking_df = sliding_top_n(
        create_df(spark, "key string, first_end long, last_end long, cnt long", spans),
        "key",
        window,
        2,
    )
    assert to_multiset(ranking_df) == to_multiset(brute_force.ranking(counts, 2))


def test_ranking_by_distinct_count_matches_brute_force(spark, either_plan):
    window = SlidingWindow(60, 5)
    events = [
        (key, second, index % 97)
        for index, (key, second) in enumerate(make_long_tail_events(5))
    ]
    distinct_visits = {
        (end, key, user)
        for key, second, user in events
        for end in brute_force.window_ends(second, window)
    }
    spans_df = to_spans(
        create_df(spark, f"{EVENT_SCHEMA}, member bigint", events),
        ["key", "member"],
        "second",
        window,
    )
    expected = brute_force.ranking(Counter(visit[:2] for visit in distinct_visits), 2)
    assert to_multiset(
        sliding_top_n(spans_df, "key", window, 2, distinct="member")
    ) == to_multiset(expected)


def test_trailing_counts_match_brute_force(spark):
    events = make_long_tail_events(6, count=400)
    expected = [
        (
            key,
            event_time,
            count,
            sum(
                other_key == key and event_time - 7 < second <= event_time
                for other_key, second in events
            ),
        )
        for (key, event_time), count in Counter(events).items()
    ]
    assert to_multiset(
        trailing_counts(create_df(spark, EVENT_SCHEMA, events), ["key"], "second", 7)
    ) == to_multiset(expected)


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(60, 7)


def test_view_falls_in_twelve_windows_with_exclusive_end(spark):
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [
            (1, 5, 1, event_type, MIDNIGHT)
            for event_type in ("pv", "PV", "pv ", "buy", None)
        ],
    )
    expected = [(MIDNIGHT + 300 * step, 1) for step in range(1, 13)]
    assert to_multiset(
        items.item_view_counts(behavior_df), "window_end", "cnt"
    ) == to_multiset(expected)


def test_ranking_breaks_ties_by_lowest_item_id(spark):
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [(None, item, None, "pv", MIDNIGHT) for item in (9, 9, 6, 5, 4, 3, 2, None)],
    )
    ranking_df = items.hot_items(behavior_df).where(col("window_end") == MIDNIGHT + 300)
    assert to_multiset(ranking_df, "row_num", "item_id") == to_multiset(
        [(1, 9), (2, 2), (3, 3), (4, 4), (5, 5)]
    )


def test_marketing_event_falls_in_17280_windows_excluding_uninstalls_and_null_types(
    spark,
):
    events_df = create_log_df(
        spark,
        "marketing_events",
        [
            ("u", event_type, "shop", 999)
            for event_type in ("Uninstall", "uninstall", None)
        ],
    )
    summary_df = marketing.marketing_by_channel(events_df).agg(
        F.sum("cnt"), F.min("window_end"), F.max("window_start")
    )
    assert tuple(summary_df.first()) == (17280, 5, 0)


def test_mean_event_time_truncates_toward_zero_without_overflow(spark):
    times_by_item = {
        1: [1, 2],
        2: [-1, -2],
        3: [2**62, 2**62 + 1, 2**62 + 2000],
        4: [-3700, -1, 0, 3599, 3600, 7201],
    }
    behavior_df = create_log_df(
        spark,
        "behavior_log",
        [
            (1, item, 1, "pv", time)
            for item in times_by_item
            for time in times_by_item[item]
        ],
    )
    expected = []
    for item, seconds in times_by_item.items():
        for end in {
            end
            for second in seconds
            for end in brute_force.window_ends(second, items.ITEM_WINDOW)
        }:
            times_in_window = [
                second for second in seconds if end - 3600 <= second < end
            ]
            expected.append(
                (
                    item,
                    end,
                    len(times_in_window),
                    int(Fraction(sum(times_in_window), len(times_in_window))),
                )
            )
    assert to_multiset(items.item_mean_event_time(behavior_df)) == to_multiset(expected)


def test_page_report_is_sorted_by_rank(spark):
    ranking_df = create_df(
        spark,
        "window_end long, row_num long, url string, cnt long",
        [(5, 2, "/100%", 1), (5, 1, "/a", 7)],
    )
    assert pages.page_reports(ranking_df).first().report.split("\n") == [
        "Window end: 1970-01-01 00:00:05.0",
        "NO1: \tpage URL = /a\tpopularity = 7",
        "NO2: \tpage URL = /100%\tpopularity = 1",
        "=" * 34,
    ]


def test_labels_use_utc_even_in_session_timezone_dst_gap(spark):
    labels_df = create_df(spark, "second long", [(1710037800,), (1735603200,)]).select(
        format_utc_label("second")
    )
    assert to_multiset(labels_df) == to_multiset(
        [("2024/03/10-02:30:00",), ("2024/12/31-00:00:00",)]
    )


def assert_ranking_tasks_bounded(spark, monkeypatch, analysis):
    """Rank 1,000 items with one view each and return the result, asserting that no partition far exceeds the in-memory row limit."""

    def top_n_with_size_check(df, *args):
        assert (
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            < 1500
        )
        return top_n(df, *args)

    monkeypatch.setattr("clickloom.workspace.ROWS_IN_MEMORY", 1000)
    monkeypatch.setattr(items, "top_n", top_n_with_size_check)
    return to_multiset(
        analysis(
            create_log_df(
                spark,
                "behavior_log",
                [(1, item, 7, "pv", 0) for item in range(1, 1001)],
            )
        )
    )


def test_category_ranking_keeps_partition_size_bounded(spark, monkeypatch):
    expected = [
        (end, 7, item, item, 1, 0.001)
        for end in range(300, 3601, 300)
        for item in range(1, 6)
    ]
    assert assert_ranking_tasks_bounded(
        spark, monkeypatch, items.hot_items_per_category
    ) == to_multiset(expected)


def test_trending_items_keeps_partition_size_bounded(spark, monkeypatch):
    expected = [
        (end, item, item, 1, 0) for end in range(300, 3601, 300) for item in range(1, 6)
    ]
    assert assert_ranking_tasks_bounded(
        spark, monkeypatch, items.trending_items
    ) == to_multiset(expected)
