"""Test attack rings (connected components) and hop distances against a pure-Python BFS. All IP addresses are synthetic."""

import random
from collections import Counter, defaultdict

from clickloom.analyses import risk
from clickloom.plans import risk as risk_plans
from clickloom.sources.tables import read_table
from tests.support import MIDNIGHT, to_multiset, create_log_df


def build_adjacency_maps(logins_df, event_type):
    ips_by_user = defaultdict(set)
    users_by_ip = defaultdict(set)
    for row in logins_df.collect():
        if row.event_type == event_type and row.user_id is not None and row.ip:
            ips_by_user[row.user_id].add(row.ip)
            users_by_ip[row.ip].add(row.user_id)
    return ips_by_user, users_by_ip


def compute_hop_distances(source_user, ips_by_user, users_by_ip):
    hops, queue = {source_user: 0}, [source_user]
    for user in queue:
        for neighbour in {
            other for ip in ips_by_user[user] for other in users_by_ip[ip]
        } - hops.keys():
            hops[neighbour] = hops[user] + 1
            queue.append(neighbour)
    return hops


def expected_rings(logins_df):
    ips_by_user, users_by_ip = build_adjacency_maps(logins_df, "fail")
    rows_by_user = {}
    for user in sorted(ips_by_user):
        if user not in rows_by_user:
            component = compute_hop_distances(user, ips_by_user, users_by_ip)
            user_and_ip_counts = len(component), len(
                {ip for member in component for ip in ips_by_user[member]}
            )
            rows_by_user |= {
                member: (member, user, *user_and_ip_counts) for member in component
            }
    return [row for row in rows_by_user.values() if row[2] > 1]


def expected_distances(clicks_df, logins_df, cap):
    valid_clicks = clicks_df.dropna(subset=["user_id", "ad_id", "epoch_s"]).collect()
    daily_counts = Counter(
        (row.user_id, row.ad_id, (row.epoch_s - MIDNIGHT) // 86400)
        for row in valid_clicks
    )
    adjacency_maps = build_adjacency_maps(logins_df, "success")
    candidates_by_user = defaultdict(list)
    for blacklisted_user in {
        key[0] for key, count in daily_counts.items() if count > cap
    }:
        for user, hops in compute_hop_distances(
            blacklisted_user, *adjacency_maps
        ).items():
            candidates_by_user[user].append((hops, blacklisted_user))
    return [(user, *min(candidates)) for user, candidates in candidates_by_user.items()]


def make_login_graph(spark, event_type, chain_length):
    """Build a login log with a long chain, a high-degree IP, small random components, and rows that add no edges."""
    rng = random.Random(1)
    edges = [
        (user + step, f"chain-{user}")
        for user in range(chain_length)
        for step in (0, 1)
    ]
    edges += [(user, "gateway") for user in range(1000, 1100)] + [
        (1000, f"roaming-{n}") for n in range(60)
    ]
    edges += [
        (rng.randint(2000, 2080), f"home-{rng.randint(0, 80)}") for _ in range(60)
    ]
    edges += [
        (0, ""),
        (1000, ""),
        (0, None),
        (1000, None),
        (None, "gateway"),
        (None, "chain-0"),
        (5000, "Gateway"),
    ]
    return create_log_df(
        spark,
        "login_log",
        [(user, ip, event_type, None) for user, ip in edges * 2]
        + [(0, "gateway", "logout", 1)],
    )


def test_rings_match_bfs_on_skewed_graph(spark, split_hot_keys):
    logins_df = make_login_graph(spark, "fail", chain_length=40)
    assert to_multiset(risk.login_attack_rings(logins_df)) == to_multiset(
        expected_rings(logins_df)
    )


def test_no_rings_without_shared_ip(spark):
    assert risk.login_attack_rings(
        create_log_df(spark, "login_log", [(1, "a", "fail", 1), (2, "b", "fail", 1)])
    ).isEmpty()


def test_distances_match_bfs_on_skewed_graph(spark, split_hot_keys):
    logins_df = make_login_graph(spark, "success", chain_length=8)
    clicks_df = create_log_df(
        spark,
        "ad_click_log",
        [(user, 1, "", "", MIDNIGHT) for user in (8, 0, 1050, 9999) * 2 + (2001,)],
    )
    assert to_multiset(
        risk.blacklist_distance(clicks_df, logins_df, cap=1)
    ) == to_multiset(expected_distances(clicks_df, logins_df, cap=1))


def test_rings_match_bfs_on_stored_logs(spark, data_dir):
    expected = expected_rings(read_table(spark, data_dir, "login_log"))
    assert to_multiset(risk_plans.login_attack_rings(spark, data_dir)) == to_multiset(
        expected
    )


def test_distances_match_bfs_on_stored_logs(spark, data_dir):
    clicks_df, logins_df = (
        read_table(spark, data_dir, table) for table in ("ad_click_log", "login_log")
    )
    assert to_multiset(risk_plans.blacklist_distance(spark, data_dir)) == to_multiset(
        expected_distances(clicks_df, logins_df, cap=100)
    )
