"""Test streaming counts and rankings with out-of-order events across micro-batches and restarts. All input is synthetic."""

from collections import Counter
from datetime import UTC, datetime
from functools import partial

from clickloom.functions.times import SlidingWindow
from clickloom.jobs import ads, items, marketing, pages, users
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    InputDirectory,
    to_multiset,
    remove_last_commit,
    numbered,
    split_and_run_batches,
    count_state_rows,
)

WINDOW = SlidingWindow(60, 5)


def make_random_behavior_log(seed):
    return brute_force.random_log(
        seed, 500, [[1], [1, 1, 1, 2, 2, 3, 4, 5, 6], [9], ["pv", "pv", "pv", "buy"]]
    )


def expected_item_ranking(rows):
    views = [
        (item, epoch_s) for _, _, item, _, behavior, epoch_s in rows if behavior == "pv"
    ]
    return brute_force.ranking(brute_force.window_counts(views, WINDOW), 2)


def make_access_log_line(url, epoch_s):
    return f"192.0.2.1 - - {datetime.fromtimestamp(epoch_s, UTC):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


def test_hot_items_deduplicates_redelivered_messages_and_reports_windows_in_order(
    spark, tmp_path
):
    rows = make_random_behavior_log(1)
    inbox = InputDirectory(tmp_path / "in", "behavior_topic")
    stored_at = datetime(2025, 1, 1)
    messages = [
        (row[0], 0, stored_at, ",".join(map(str, row[1:])).encode()) for row in rows
    ]
    invalid_message = (1, 0, stored_at, None)
    delivered = [
        invalid_message,
        *(
            message
            for pair in zip(messages, messages[:3] + messages)
            for message in pair
        ),
        messages[0],
        invalid_message,
    ]
    build = partial(
        items.hot_items_job,
        spark,
        inbox.source,
        tmp_path / "out",
        WINDOW,
        top=2,
        disorder=3,
    )
    job = split_and_run_batches(build, inbox, delivered)
    remove_last_commit(job, "ranking")
    build().finish()

    expected = expected_item_ranking(rows)
    assert to_multiset(job.read("ranking")) == to_multiset(expected)
    assert job.read("rejected").count() == 1
    report_text = "".join(
        path.read_text()
        for path in sorted((tmp_path / "out" / "reports").glob("batch=*/part-*"))
    )
    headers = [
        line for line in report_text.splitlines() if line.startswith("Window end")
    ]
    assert headers == sorted(set(headers)) and len(headers) == len(
        {row[0] for row in expected}
    )


def test_changelog_retracts_only_added_rows_and_converges_to_final_ranking(
    spark, tmp_path
):
    rows = make_random_behavior_log(2)
    inbox = InputDirectory(tmp_path / "in")
    build = partial(
        items.hot_items_changelog_job,
        spark,
        inbox.source,
        tmp_path / "out",
        WINDOW,
        top=2,
        disorder=3,
    )
    for start in range(0, len(rows), 170):
        inbox.deliver(rows[start : start + 170])
        job = build()
        job.catch_up(close_windows=False)
        remove_last_commit(job, "changelog")

    changes = job.read("changelog").orderBy("change_no").collect()
    table = {}
    for change in changes:
        key, value = change[2:4], change[4:]
        if change.is_add:
            assert table.setdefault(key, value) is value
        else:
            assert table.pop(key) == value
    assert not all(change.is_add for change in changes)
    assert (
        max(
            Counter((change.change_no // 2, *change[2:]) for change in changes).values()
        )
        == 1
    )
    assert (
        to_multiset([key + value for key, value in table.items()])
        == to_multiset(job.read("ranking"))
        == to_multiset(expected_item_ranking(rows))
    )


def test_hot_pages_emits_closed_windows_and_counts_late_requests_in_open_windows(
    spark, tmp_path
):
    inbox = InputDirectory(tmp_path / "in")
    build = partial(pages.hot_pages_job, spark, inbox.source, tmp_path / "out")
    on_time = [("/a", MIDNIGHT), ("/a", MIDNIGHT + 1000)]
    late = [
        ("/barely", MIDNIGHT + 941),
        ("/partly", MIDNIGHT + 500),
        ("/wholly", MIDNIGHT + 100),
    ]

    inbox.deliver(
        numbered(
            [(make_access_log_line(*request),) for request in on_time] + [("junk",)]
        )
    )
    build().catch_up()
    assert to_multiset(build().read("ranking"), "window_end") == to_multiset(
        [(MIDNIGHT + 5 * step,) for step in range(1, 121)]
    )

    inbox.deliver(numbered([(make_access_log_line(*request),) for request in late]))
    job = build()
    job.finish()
    counts = brute_force.window_counts(on_time + late, pages.PAGE_WINDOW)
    expected_counts = {
        (end, url): count
        for (end, url), count in counts.items()
        if url == "/a" or end > MIDNIGHT + 940
    }
    assert to_multiset(job.read("ranking")) == to_multiset(
        brute_force.ranking(expected_counts, 3)
    )
    assert to_multiset(job.read("rejected"), "line") == to_multiset([("junk",)])


def test_revised_ranking_depends_on_arrival_order_but_not_batch_boundaries(
    spark, tmp_path
):
    rows = brute_force.random_log(
        3, 400, [["GET", "GET", "POST"], ["/a", "/a", "/b", "/c", None]], disorder=40
    )
    counts, max_event_time = Counter(), 0
    for _, method, url, epoch_s in rows:
        if method == "GET" and url:
            counts.update(
                (end, url)
                for end in brute_force.window_ends(epoch_s, WINDOW)
                if max_event_time - 10 < end + 5
            )
        max_event_time = max(max_event_time, epoch_s)

    inbox = InputDirectory(tmp_path / "in", "page_requests")
    build = partial(
        pages.revised_pages_job,
        spark,
        inbox.source,
        tmp_path / "out",
        WINDOW,
        top=2,
        disorder=10,
        grace=5,
    )
    job = split_and_run_batches(
        build,
        inbox,
        [
            (seq, "", "-", epoch_s * 1000, method, url)
            for seq, method, url, epoch_s in rows
        ],
    )
    remove_last_commit(job, "ranking")
    build().catch_up()
    assert to_multiset(build().read("ranking")) == to_multiset(
        brute_force.ranking(counts, 2)
    )


def test_channel_counts_match_reference(spark, tmp_path):
    behaviors = ["view", "install", "uninstall", None]
    channels = ["store", "", None]
    rows = brute_force.random_log(4, 400, [behaviors, channels], steps=(0, 1, 70))
    inbox = InputDirectory(tmp_path / "in", "marketing_events")
    build = partial(
        marketing.channel_counts_job,
        spark,
        inbox.source,
        tmp_path / "out",
        WINDOW,
        disorder=3,
    )
    events = [
        (seq, "u", behavior, channel, epoch_s * 1000 + 999)
        for seq, behavior, channel, epoch_s in rows
    ]
    job = split_and_run_batches(build, inbox, events)
    filtered_events = [
        ((row[2], row[1]), row[3])
        for row in rows
        if row[1] in ("view", "install") and row[2] is not None
    ]
    expected = [
        (end - 60, end, *key, count)
        for (end, key), count in brute_force.window_counts(
            filtered_events, WINDOW
        ).items()
    ]
    assert to_multiset(job.read("counts")) == to_multiset(expected)


def test_province_counts_and_warnings_match_reference(spark, tmp_path):
    rows = brute_force.random_clicks(5)
    inbox = InputDirectory(tmp_path / "in")
    build = partial(
        ads.province_clicks_job,
        spark,
        inbox.source,
        tmp_path / "out",
        cap=9,
        window=WINDOW,
        disorder=3,
    )
    job = split_and_run_batches(build, inbox, rows)
    remove_last_commit(job, "counts")
    build().finish()

    click_numbers = brute_force.number_clicks(rows)
    counts = brute_force.window_counts(
        [(row[3], row[-1]) for row in rows if click_numbers[row[0]] <= 9], WINDOW
    )
    assert to_multiset(job.read("counts")) == to_multiset(
        [(*group, count) for group, count in counts.items()]
    )
    warnings = [
        (row[1], row[2], row[-1]) for row in rows if click_numbers[row[0]] == 10
    ]
    assert to_multiset(
        job.read("warning"), "user_id", "ad_id", "epoch_s"
    ) == to_multiset(warnings)


def test_inactivity_equal_to_session_gap_keeps_session_open_across_restarts(
    spark, tmp_path
):
    events = [
        (1, "pv", 0),
        (2, "pv", 1800),
        (1, None, 1800),
        (1, "buy", 3600),
        (1, "pv", 5401),
    ]
    rows = numbered(
        [(user, 1, 1, behavior, MIDNIGHT + second) for user, behavior, second in events]
    )
    inbox = InputDirectory(tmp_path / "in", "behavior_log")
    job = split_and_run_batches(
        partial(users.sessions_job, spark, inbox.source, tmp_path / "out"), inbox, rows
    )
    sessions = [
        (row[0], row[1] - MIDNIGHT, row[2] - MIDNIGHT, *row[3:])
        for row in job.read("sessions").collect()
    ]
    assert to_multiset(sessions) == to_multiset(
        [(1, 0, 3600, 3, 1, 1), (1, 5401, 5401, 1, 1, 0), (2, 1800, 1800, 1, 1, 0)]
    )


def test_dedup_drops_duplicates_across_batches_but_keeps_late_first_occurrences(
    spark, tmp_path
):
    event = (1, 2, 3, "pv", MIDNIGHT)
    event_with_nulls = (None, 2, None, None, MIDNIGHT)
    late_event = (1, 2, 3, "pv", -5)
    inbox = InputDirectory(tmp_path / "in", "behavior_log")
    rows = numbered(
        [
            event,
            event_with_nulls,
            event,
            (1, 2, 3, "pv", None),
            late_event,
            event_with_nulls,
            event,
        ]
    )
    job = split_and_run_batches(
        partial(users.behavior_dedup_job, spark, inbox.source, tmp_path / "out"),
        inbox,
        rows,
        parts=2,
    )
    assert to_multiset(job.read("events")) == to_multiset(
        [event, event_with_nulls, late_event]
    )


def test_dedup_evicts_old_events_from_state_and_still_drops_their_duplicates(
    spark, tmp_path
):
    inbox = InputDirectory(tmp_path / "in", "behavior_log")
    job = users.behavior_dedup_job(spark, inbox.source, tmp_path / "out", horizon=60)
    events = [(user, 1, None, "pv", MIDNIGHT) for user in range(10)]
    newer_event = (99, 1, 1, "pv", MIDNIGHT + 61)
    out_of_range_events = [
        (1, 1, 1, "pv", epoch_s) for epoch_s in (2**63 - 1, -(2**63))
    ]
    for batch, expected_state_rows in (
        (events + out_of_range_events, 12),
        ([newer_event], 3),
        (events + out_of_range_events + [newer_event], 3),
    ):
        inbox.deliver(numbered(batch))
        assert count_state_rows(job.catch_up()) == expected_state_rows
    assert to_multiset(job.read("events")) == to_multiset(
        [*events, *out_of_range_events, newer_event]
    )


def test_purchase_event_closes_item_window(spark, tmp_path):
    inbox = InputDirectory(tmp_path / "in", "behavior_topic")
    values = [f"1,7,1,pv,{MIDNIGHT}", f"1,7,1,buy,{MIDNIGHT + 9}"]
    inbox.deliver(
        [
            (offset, 0, datetime(2025, 1, 1), value.encode())
            for offset, value in enumerate(values)
        ]
    )
    job = items.hot_items_job(spark, inbox.source, tmp_path / "out", WINDOW)
    job.catch_up()
    assert to_multiset(job.read("ranking")) == to_multiset([(MIDNIGHT + 5, 1, 7, 1)])


def test_uncapped_counts_include_all_clicks_and_window_labels(spark, tmp_path):
    inbox = InputDirectory(tmp_path / "in")
    clicks = [(1, 2, "p", "c", MIDNIGHT - 1)] * 101 + [(1, 2, "", "c", MIDNIGHT)]
    build = partial(
        ads.uncapped_province_clicks_job,
        spark,
        inbox.source,
        tmp_path / "out",
        SlidingWindow(5, 5),
    )
    expected = [
        (MIDNIGHT, "2024/12/31-16:00:00", "p", 101),
        (MIDNIGHT + 5, "2024/12/31-16:00:05", "", 1),
    ]
    assert to_multiset(
        split_and_run_batches(build, inbox, numbered(clicks), parts=2).read("counts")
    ) == to_multiset(expected)
