"""Brute-force reference implementations of the rules, and random log generators. All IPs and IDs are synthetic."""

import itertools
import random
from collections import Counter, defaultdict

from tests.support import MIDNIGHT, numbered


def window_ends(timestamp, window):
    first_end = timestamp // window.slide * window.slide + window.slide
    return range(first_end, first_end + window.size, window.slide)


def window_counts(events, window):
    """Count ``(key, timestamp)`` events by ``(window_end, key)``."""
    return Counter(
        (end, key)
        for key, timestamp in events
        for end in window_ends(timestamp, window)
    )


def ranking(counts, n):
    by_window = defaultdict(list)
    for (end, key), count in counts.items():
        by_window[end].append((-count, key))
    return [
        (end, rank, key, -negated_count)
        for end, entries in by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(entries)[:n], start=1)
    ]


def group_events_by_key(rows, by_arrival=False):
    """Group rows of the form ``(seq, key, ..., timestamp)`` by key, in event-time or arrival order."""
    grouped = defaultdict(list)
    valid_rows = (row for row in rows if row[1] is not None and row[-1] is not None)
    for row in sorted(
        valid_rows, key=lambda row: row[0] if by_arrival else (row[-1], row[0])
    ):
        grouped[row[1]].append(row)
    return grouped.items()


def find_failure_pairs(logins, duration=2, by_arrival=False):
    return [
        (current[0], user, previous[-1], current[-1])
        for user, events in group_events_by_key(logins, by_arrival)
        for previous, current in itertools.pairwise(events)
        if previous[3] == current[3] == "fail" and current[-1] < previous[-1] + duration
    ]


def find_failure_bursts(logins, duration=2, threshold=2):
    closed_bursts = []
    for user, events in group_events_by_key(logins):
        burst = []
        for *_, event_type, timestamp in events:
            if burst and timestamp > burst[0] + duration:
                closed_bursts.append((user, burst))
                burst = []
            burst = [*burst, timestamp] if event_type == "fail" else []
        closed_bursts.append((user, burst))
    return [
        (user, burst[0], burst[-1], len(burst))
        for user, burst in closed_bursts
        if len(burst) > threshold
    ]


def find_takeovers(logins, min_failures=3, duration=60):
    alerts = []
    for user, events in group_events_by_key(logins):
        failure_times = []
        for seq, _, ip, event_type, timestamp in events:
            recent_failures = [
                time for time in failure_times if timestamp - time < duration
            ]
            if event_type == "success" and len(recent_failures) >= min_failures:
                alerts.append(
                    (seq, user, ip, timestamp, recent_failures[0], len(recent_failures))
                )
            failure_times = [*failure_times, timestamp] if event_type == "fail" else []
    return alerts


def compute_order_statuses(orders, limit=900):
    statuses = []
    for order_id, events in group_events_by_key(orders):
        for index, (seq, _, event_type, _, timestamp) in enumerate(events):
            if event_type == "create":
                is_paid = any(
                    event[2] == "pay" and event[-1] - timestamp < limit
                    for event in events[index:]
                )
                statuses.append(
                    (seq, order_id, "payed successfully" if is_paid else "timeout")
                )
    return statuses


def number_clicks(clicks):
    """Map each click's ``seq`` to its running count per user, ad and day in the shop's time zone."""
    counts, count_by_seq = Counter(), {}
    for user, events in group_events_by_key(clicks):
        for seq, _, ad, *_, timestamp in events:
            key = (user, ad, (timestamp - MIDNIGHT) // 86400)
            counts[key] += 1
            count_by_seq[seq] = counts[key]
    return count_by_seq


def random_log(
    seed,
    count,
    column_choices,
    steps=(0, 0, 0, 1, 1, 2),
    disorder=3,
    start=MIDNIGHT - 150,
):
    """Generate rows from ``column_choices`` in arrival order, with event times up to ``disorder`` seconds late."""
    rng = random.Random(seed)
    arrival_times = itertools.accumulate(
        (rng.choice(steps) for _ in range(count)), initial=start
    )
    return numbered(
        [
            (*map(rng.choice, column_choices), now - rng.randint(0, disorder))
            for now in arrival_times
        ]
    )


def random_logins(seed, count=900, odd=False):
    """Generate skewed logins: about half belong to one user, and most fail. Set ``odd`` to include nulls."""
    users = [7, 7, 7, 8, 9, 2**62 + 1] + [None] * odd
    event_types = ["fail"] * 16 + ["success", "success", "FAIL"] + [None] * odd
    return random_log(
        seed, count, [users, ["192.0.2.1", ""] + [None] * odd, event_types]
    )


def random_orders(seed, count=700):
    return random_log(
        seed,
        count,
        [
            [1] * 8 + list(range(2, 18)),
            ["create", "create", "pay", "cancel"],
            ["", "p"],
        ],
    )


def random_clicks(seed, count=700):
    users = [7] * 8 + list(range(12))
    ads = [1, 1, 2**62 + 1]
    return random_log(
        seed, count, [users, ads, ["north", "North", "", "岚泽"], ["town"]]
    )
