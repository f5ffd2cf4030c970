"""Test arrival-order streaming jobs against plain Python reference implementations. All input is synthetic."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from clickloom.functions.times import YEAR_2100, SlidingWindow
from clickloom.jobs import ads, items, logins
from clickloom.plans.catalog import QUERIES
from clickloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    InputDirectory,
    to_multiset,
    remove_last_commit,
    numbered,
    split_and_run_batches,
)


def inject_invalid_rows(rows):
    """Overwrite the timestamp or key of a few random rows with null, out-of-range or boundary values."""
    rng, rows = random.Random(0), [list(row) for row in rows]
    for field_index, value in [
        (-1, None),
        (-1, -1),
        (-1, YEAR_2100),
        (-1, 2**63 - 1),
        (-1, 0),
        (1, None),
    ] * 2:
        rng.choice(rows)[field_index] = value
    return list(map(tuple, rows))


def detect_bursts_in_arrival_order(rows):
    """Return the expected login failure burst alerts and the ``seq`` of each late row."""
    watermark, open_bursts, closed_bursts, late_seqs = -99, {}, [], []
    for seq, user, _, event_type, epoch_s in rows:
        if user is None or epoch_s is None or not 0 <= epoch_s < YEAR_2100:
            continue
        late_seqs += [(seq,)] * (epoch_s < watermark)
        if event_type == "fail":
            open_bursts.setdefault(user, []).append((seq, user, epoch_s))
        else:
            open_bursts.pop(user, None)
        if epoch_s - 3 > watermark:
            watermark = epoch_s - 3
            closed_bursts += [
                open_bursts.pop(burst_user)
                for burst_user, burst in list(open_bursts.items())
                if burst[0][2] + 2 <= watermark
            ]
    return [
        (*burst[0], burst[-1][2], len(burst))
        for burst in [*closed_bursts, *open_bursts.values()]
        if len(burst) > 2
    ], late_seqs


def test_click_cap_uses_day_of_max_event_time_seen(spark, tmp_path):
    fields = [[1, 1, 1, 2], [5, 6], ["p"], ["c"]]
    rows = inject_invalid_rows(
        brute_force.random_log(1, 300, fields, disorder=40, start=MIDNIGHT - 60)
    )
    max_event_time = 0
    click_counts = Counter()
    expected = []
    for seq, user, ad, _, _, epoch_s in rows:
        if user is None or epoch_s is None or not 0 <= epoch_s < YEAR_2100:
            expected.append((seq, user, ad, None, None, None, "invalid", None))
            continue
        max_event_time = max(max_event_time, epoch_s)
        key = user, ad, date(1970, 1, 1) + timedelta(seconds=max_event_time + 8 * 3600)
        click_counts[key] += 1
        status = ("passed", None) if click_counts[key] <= 9 else ("dropped", None)
        status = (
            ("warning", "Click ad over 9 times today.")
            if click_counts[key] == 10
            else status
        )
        expected.append(
            (seq, *key, max_event_time - epoch_s, click_counts[key], *status)
        )

    inbox = InputDirectory(tmp_path / "in", "ad_click_log")
    job = split_and_run_batches(
        partial(ads.arrival_cap_job, spark, inbox.source, tmp_path / "out", cap=9),
        inbox,
        rows,
    )
    assert len({day for _, _, day in click_counts}) == 2 and to_multiset(
        job.read("clicks")
    ) == to_multiset(expected)
    assert to_multiset(job.read("late")) == to_multiset(
        [row for row in expected if row[4]]
    )


def test_late_logins_still_extend_and_cancel_bursts(spark, tmp_path):
    fields = [[1, 1, 2, 3], [""], ["fail"] * 6 + ["success", None]]
    rows = inject_invalid_rows(brute_force.random_log(2, 600, fields, disorder=9))
    inbox = InputDirectory(tmp_path / "in", "login_log")
    job = split_and_run_batches(
        partial(logins.arrival_burst_job, spark, inbox.source, tmp_path / "out"),
        inbox,
        rows,
        parts=4,
    )
    alerts, late_seqs = detect_bursts_in_arrival_order(rows)
    assert (
        alerts
        and late_seqs
        and to_multiset(job.read("alerts").drop("msg")) == to_multiset(alerts)
    )
    assert to_multiset(job.read("late"), "seq") == to_multiset(late_seqs)
    assert to_multiset(job.read("rejected"), "reason") == {
        ("incomplete",): 4,
        ("bad_clock",): 6,
    }


def test_bursts_from_replayed_sample_logins_match_reference(spark, data_dir):
    alerts, _ = detect_bursts_in_arrival_order(
        sorted(read_table(spark, data_dir, "login_log").collect())
    )
    assert to_multiset(
        QUERIES["login_burst_late_rows_job"](spark, data_dir).drop("msg")
    ) == to_multiset(alerts)


def test_each_window_reports_closing_offset_and_late_view_count(spark, tmp_path):
    window = SlidingWindow(20, 5)
    stored_at = datetime(2025, 1, 1, tzinfo=UTC)
    fields = [[1], [1, 1, 2, 3], [9], ["pv", "pv", "buy"]]
    rows = brute_force.random_log(3, 300, fields, disorder=25, steps=(0, 0, 1, 30))
    view_counts, late_counts, closing_offsets, watermark = (
        defaultdict(Counter),
        Counter(),
        {},
        MIDNIGHT - 10_000,
    )
    for seq, _, item, _, behavior, epoch_s in rows:
        closing_offsets |= dict.fromkeys(
            range(watermark + 1, epoch_s + 1), (seq % 3, seq)
        )
        watermark = max(watermark, epoch_s)
        for end in brute_force.window_ends(epoch_s, window) if behavior == "pv" else ():
            if end <= watermark:
                late_counts[end] += 1
            else:
                view_counts[end][item] += 1
    expected = [
        (
            end,
            sorted(sorted(views), key=lambda item: -views[item])[:2],
            views.total(),
            late_counts[end],
            *partition_offset,
        )
        for end, views in sorted(view_counts.items())
        for partition_offset in [closing_offsets.get(end, (None, None))]
    ]

    def make_message(seq, *fields):
        return (
            seq,
            seq % 3,
            stored_at + timedelta(seconds=3 * seq),
            ",".join(map(str, fields)).encode(),
        )

    valid_messages = [make_message(*row) for row in rows]
    messages = [
        make_message(-1, 1, 1, 9, "pv", -1),
        make_message(-2, 1, 1, 9, "pv", MIDNIGHT * 1000),
        *valid_messages,
        *valid_messages[::20],
    ]
    inbox = InputDirectory(tmp_path / "in", "behavior_topic")
    build = partial(
        items.window_closing_job, spark, inbox.source, tmp_path / "out", window, top=2
    )
    job = split_and_run_batches(build, inbox, messages)
    assert late_counts.total() and sorted(job.read("windows").collect()) == expected
    assert to_multiset(job.read("rejected"), "reason") == {("bad_clock",): 2}


@pytest.mark.parametrize(
    "build, name, fields",
    [
        (ads.ad_blacklist_job, "clicks", (5, "p", "c")),
        (logins.failure_arrival_job, "alerts", ("", "fail")),
    ],
)
def test_state_changelog_size_does_not_scale_with_stored_key_count(
    spark, tmp_path, build, name, fields
):
    inbox = InputDirectory(tmp_path / "in")
    rng = random.Random(0)
    job = build(spark, inbox.source, tmp_path / "out")

    def run_batch_and_measure_changelog(users):
        existing_files = set(Path(job.progress_path(name)).rglob("*.changelog"))
        inbox.deliver(numbered([(user, *fields, MIDNIGHT) for user in users]))
        job.catch_up(close_windows=False)
        return sum(
            path.stat().st_size
            for path in set(Path(job.progress_path(name)).rglob("*.changelog"))
            - existing_files
        )

    bytes_written = []
    for stored_users in (range(5000), range(200_000)):
        run_batch_and_measure_changelog(stored_users)
        bytes_written.append(
            run_batch_and_measure_changelog(rng.sample(stored_users, 100))
        )
    assert 0 < bytes_written[1] < 2 * bytes_written[0]


def test_batch_retried_after_restart_is_counted_exactly_once(spark, tmp_path):
    inbox = InputDirectory(tmp_path / "in")
    for seconds in ([5, 9], [3, 12], [12]):
        inbox.deliver(
            numbered(
                [(1, 2, "p", "c", MIDNIGHT + second) for second in seconds]
                + [(f"junk {seconds[0]}",)]
            )
        )
        job = ads.ad_blacklist_job(spark, inbox.source, tmp_path / "out", cap=4)
        job.catch_up(close_windows=False)
        for name in ("intake", "clicks"):
            remove_last_commit(job, name)
    assert to_multiset(job.read("clicks"), "label") == {("passed",): 4, ("warning",): 1}
    assert [
        spark.read.parquet(job.path(name)).count() for name in ("late", "rejected")
    ] == [1, 3]
