"""Test streaming detectors with out-of-order events across micro-batches and restarts. All input is synthetic."""

from functools import partial

import pytest

from clickloom.jobs import ads, logins, orders, users
from clickloom.sources.streams import TextFileSource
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


@pytest.fixture
def inbox(tmp_path):
    return InputDirectory(tmp_path / "in")


def test_failure_bursts_match_reference(spark, tmp_path, inbox):
    rows = brute_force.random_logins(1)
    job = split_and_run_batches(
        partial(logins.failure_burst_job, spark, inbox.source, tmp_path / "out"),
        inbox,
        rows,
        parts=5,
    )
    expected = [
        (*burst[:3], f"login fail in 2s for {burst[3]} times.")
        for burst in brute_force.find_failure_bursts(rows)
    ]
    assert to_multiset(job.read("alerts")) == to_multiset(expected)


def test_burst_is_emitted_on_timeout_without_new_events_for_user(
    spark, tmp_path, inbox
):
    job = logins.failure_burst_job(spark, inbox.source, tmp_path / "out")
    queries = job.start()
    try:
        for batch, expected_alert_count in (
            ([(1, 0), (1, 1), (1, 2), (2, 5)], 0),
            ([(2, 6)], 1),
        ):
            inbox.deliver(
                numbered(
                    [(user, "", "fail", MIDNIGHT + second) for user, second in batch]
                )
            )
            for query in queries:
                query.processAllAvailable()
            assert job.read("alerts").count() == expected_alert_count
        assert count_state_rows(queries) == 1
    finally:
        for query in queries:
            query.stop()


def test_event_time_failure_pairs_match_reference(spark, tmp_path, inbox):
    rows = brute_force.random_logins(2)
    job = split_and_run_batches(
        partial(logins.failure_pattern_job, spark, inbox.source, tmp_path / "out"),
        inbox,
        rows,
        parts=5,
    )
    assert to_multiset(job.read("alerts").drop("msg")) == to_multiset(
        brute_force.find_failure_pairs(rows)
    )


def test_row_at_lateness_limit_is_kept_and_row_beyond_it_is_dropped(
    spark, tmp_path, inbox
):
    events = [(1, 7), (2, 7), (3, 10), (1, 7), (2, 6)]
    rows = numbered([(user, "", "fail", MIDNIGHT + second) for user, second in events])
    job = split_and_run_batches(
        partial(logins.failure_pattern_job, spark, inbox.source, tmp_path / "out"),
        inbox,
        rows,
        parts=2,
    )
    assert to_multiset(job.read("alerts"), "user_id") == to_multiset([(1,)])


def test_arrival_order_pairs_are_emitted_per_batch_and_idempotent_on_retry(
    spark, tmp_path, inbox
):
    rows = brute_force.random_logins(3, count=299)
    for end in (100, 200, 300):
        inbox.deliver(rows[end - 100 : end])
        job = logins.failure_arrival_job(spark, inbox.source, tmp_path / "out")
        job.catch_up()
        assert to_multiset(job.read("alerts").drop("msg")) == to_multiset(
            brute_force.find_failure_pairs(rows[:end], by_arrival=True)
        )
        remove_last_commit(job, "alerts")


def test_account_takeovers_match_reference(spark, tmp_path):
    rows = brute_force.random_logins(4, odd=True)
    inbox = InputDirectory(tmp_path / "in", "login_log")
    build = partial(
        logins.account_takeover_job, spark, inbox.source, tmp_path / "out", duration=12
    )
    expected = brute_force.find_takeovers(rows, duration=12)
    assert expected and to_multiset(
        split_and_run_batches(build, inbox, rows, parts=5).read("alerts")
    ) == to_multiset(expected)


def test_order_statuses_match_reference_and_are_routed_by_label(spark, tmp_path, inbox):
    rows = brute_force.random_orders(5)
    build = partial(
        orders.order_pay_job,
        spark,
        inbox.source,
        tmp_path / "out",
        limit=10,
        disorder=3,
    )
    statuses_df = split_and_run_batches(build, inbox, rows, parts=5).read("verdicts")
    assert to_multiset(statuses_df.drop("label")) == to_multiset(
        brute_force.compute_order_statuses(rows, limit=10)
    )
    assert set(to_multiset(statuses_df, "result", "label")) == {
        ("payed successfully", "payed"),
        ("timeout", "warning"),
    }


def test_paid_order_is_emitted_immediately_and_unpaid_order_on_timeout(
    spark, tmp_path, inbox
):
    job = orders.order_pay_job(spark, inbox.source, tmp_path / "out")
    steps = [
        (
            [(1, "create", 0), (2, "create", 0), (1, "pay", 5), (3, "cancel", 899)],
            [(1, "payed")],
            1,
        ),
        ([(3, "cancel", 900)], [(1, "payed"), (2, "warning")], 0),
    ]
    for events, expected_statuses, open_order_count in steps:
        inbox.deliver(
            numbered(
                [
                    (order, event_type, "", MIDNIGHT + second)
                    for order, event_type, second in events
                ]
            )
        )
        assert count_state_rows(job.catch_up()) == open_order_count
        assert to_multiset(job.read("verdicts"), "order_id", "label") == to_multiset(
            expected_statuses
        )


def test_streaming_click_cap_matches_reference_across_midnight(spark, tmp_path, inbox):
    rows = brute_force.random_clicks(6)
    build = partial(
        ads.ad_blacklist_job, spark, inbox.source, tmp_path / "out", cap=9, disorder=3
    )
    click_numbers = brute_force.number_clicks(rows)
    expected = [
        (*row, "passed" if click_numbers[row[0]] <= 9 else "warning")
        for row in rows
        if click_numbers[row[0]] <= 10
    ]
    assert to_multiset(
        split_and_run_batches(build, inbox, rows, parts=4)
        .read("clicks")
        .drop("day", "msg")
    ) == to_multiset(expected)


def test_abandoned_carts_match_reference(spark, tmp_path):
    events = brute_force.random_orders(7)
    inbox = InputDirectory(tmp_path / "in", "behavior_log")
    behavior_by_event_type = {"create": "cart", "pay": "buy", "cancel": None}
    rows = [
        (seq, key // 4, key % 4, None, behavior_by_event_type[event_type], epoch_s)
        for seq, key, event_type, _, epoch_s in events
    ]
    build = partial(
        users.abandoned_carts_job,
        spark,
        inbox.source,
        tmp_path / "out",
        limit=20,
        disorder=3,
    )
    unpaid_seqs = {
        status[0]
        for status in brute_force.compute_order_statuses(events, limit=20)
        if status[2] == "timeout"
    }
    expected = [
        (*row[:3], row[-1], row[-1] + 20) for row in rows if row[0] in unpaid_seqs
    ]
    assert to_multiset(
        split_and_run_batches(build, inbox, rows).read("carts")
    ) == to_multiset(expected)


def test_receipt_join_matches_reference_when_one_stream_lags(spark, tmp_path):
    tx_ids = ["hot"] * 5 + ["Hot", "", None, *"abcdefg"]
    payments = brute_force.random_log(
        8, 200, [[1, None], ["pay", "pay", "create"], tx_ids]
    )
    receipts = brute_force.random_log(9, 200, [tx_ids, ["card"]])
    inboxes = InputDirectory(tmp_path / "orders", "order_log"), InputDirectory(
        tmp_path / "receipts", "receipt_log"
    )
    build = partial(
        orders.receipt_match_job,
        spark,
        *(inbox.source for inbox in inboxes),
        tmp_path / "out",
        4,
        disorder=3,
    )
    inboxes[0].deliver(payments[:150])
    inboxes[1].deliver(receipts[:50])
    build().catch_up()
    inboxes[0].deliver(payments[150:])
    inboxes[1].deliver(receipts[50:])
    assert count_state_rows(build().finish()) == 0

    payments, receipts = [
        payment for payment in payments if payment[2] == "pay" and payment[3]
    ], [receipt for receipt in receipts if receipt[1]]
    pairs = [
        (p[0], r[0], "matched")
        for p in payments
        for r in receipts
        if p[3] == r[1] and abs(p[-1] - r[-1]) < 4
    ]
    unmatched_payments = [
        (payment[0], None, "no_receipt")
        for payment in payments
        if payment[0] not in {pair[0] for pair in pairs}
    ]
    unmatched_receipts = [
        (None, receipt[0], "no_payment")
        for receipt in receipts
        if receipt[0] not in {pair[1] for pair in pairs}
    ]
    assert to_multiset(
        build().read("payments"), "pay_seq", "receipt_seq", "status"
    ) == to_multiset(pairs + unmatched_payments + unmatched_receipts)


def test_finish_drains_backlog_of_rate_limited_source_first(spark, tmp_path, inbox):
    for second in range(4):
        inbox.deliver([(1, "", "fail", MIDNIGHT + second)])
    job = logins.failure_pattern_job(
        spark, TextFileSource(inbox.folder, batch_limit=1), tmp_path / "out"
    )
    job.finish()
    assert job.read("alerts").count() == 3


def test_resuming_with_different_parameters_raises(spark, tmp_path, inbox):
    orders.order_pay_job(spark, inbox.source, tmp_path / "out", limit=900)
    with pytest.raises(ValueError, match="other rules"):
        orders.order_pay_job(spark, inbox.source, tmp_path / "out", limit=600)
