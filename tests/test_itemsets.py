"""Tests for frequent itemset mining, with and without very long baskets."""

import itertools
import random
from collections import Counter

import pytest

from clickloom.analyses.items import related_items
from clickloom.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from clickloom.workspace import materialize
from tests.support import to_multiset, create_df, create_log_df


def make_basket_items_df(spark, baskets):
    return create_df(
        spark,
        "basket long, item long",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )


@pytest.mark.parametrize(
    ("long_baskets", "length"), [(0, 0), (1, 97), (1, 1200), (4, 150)], ids=str
)
def test_frequent_itemsets_match_brute_force(
    spark, split_hot_keys, long_baskets, length
):
    rng = random.Random(1)
    min_support = 3
    shared_items = {0, 1, 20}
    baskets = [set(rng.sample(range(10), rng.randint(1, 5))) for _ in range(40)]
    candidates = {
        subset
        for size in range(2, 6)
        for subset in itertools.combinations([*range(10), 20], size)
    }
    for basket_index in range(long_baskets):
        # Each item specific to this long basket is frequent, and forms a frequent pair with exactly one other item.
        basket_items = range(
            10_000 * (basket_index + 1), 10_000 * (basket_index + 1) + length // 2 * 2
        )
        pairs = list(itertools.batched(basket_items, 2))
        baskets += [shared_items | set(basket_items), *map(set, pairs * 2)]
        candidates.update(pairs)

    counts = {
        subset: sum(basket.issuperset(subset) for basket in baskets)
        for subset in candidates
    }
    actual = sorted(
        (tuple(row.items), row.freq)
        for row in find_frequent_itemsets(
            make_basket_items_df(spark, baskets), min_support
        ).collect()
    )
    assert actual == sorted(
        (subset, count) for subset, count in counts.items() if count >= min_support
    )


def test_identical_long_baskets_do_not_trigger_subset_enumeration(spark):
    baskets = [
        range(40),
        range(40),
        range(38, 139),
        *([item] for item in range(139) for _ in range(2)),
    ]
    assert find_frequent_itemsets(
        make_basket_items_df(spark, baskets), needed=3
    ).collect() == [([38, 39], 3)]


@pytest.mark.parametrize("needed", [1, 12])
def test_pair_counts_are_exact_regardless_of_which_baskets_are_handled_separately(
    spark, needed
):
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(15), rng.randint(1, 12))) for _ in range(50)]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    pairs = find_frequent_pairs(make_basket_items_df(spark, baskets), needed).collect()
    actual = [(*sorted([pair.item, pair.other]), pair.freq) for pair in pairs]
    assert to_multiset(actual) == to_multiset(
        [(*pair, count) for pair, count in counts.items() if count >= needed]
    )


def test_infrequent_pairs_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr("clickloom.operators.itemsets.materialize", materialize_spy)
    # Using a grid's rows and columns as baskets puts each item in two baskets and each pair in at most one.
    grid = list(itertools.batched(range(900), 30))
    basket_items_df = make_basket_items_df(spark, [*grid, *zip(*grid), (0, 1)])
    assert to_multiset(
        find_frequent_pairs(basket_items_df, 2), "item", "other", "freq"
    ) == to_multiset([(0, 1, 2)])
    assert max(df.count() for df in materialized_dfs) <= basket_items_df.count()


@pytest.mark.parametrize(
    ("needed", "broadcast_limit"), [(2, 100), (3, 0)], ids=["broadcast", "shuffled"]
)
def test_related_items_match_brute_force_when_long_baskets_overlap(
    spark, monkeypatch, needed, broadcast_limit
):
    monkeypatch.setattr("clickloom.operators.itemsets.SHORT_BASKET", 8)
    monkeypatch.setattr("clickloom.operators.itemsets.ROWS_NUMBERED_TOGETHER", 7)
    monkeypatch.setattr(
        "clickloom.operators.itemsets.MAX_BROADCAST_ITEMS", broadcast_limit
    )
    monkeypatch.setattr("clickloom.operators.skew.DEFAULT_ONE_TASK_ROWS", 7)
    rng = random.Random(3)
    basket_sizes = [*(rng.randint(1, 8) for _ in range(30)), 9, 20, 20, 25, 30]
    views = [
        (user, item)
        for user, size in enumerate(basket_sizes)
        for item in rng.sample(range(-5, 35), size)
    ]
    users_by_item = {
        item: {user for user, viewed_item in views if viewed_item == item}
        for _, item in views
    }
    expected = []
    for item, users in users_by_item.items():
        similarities = [
            (
                other,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other, other_users in users_by_item.items()
        ]
        ranked = sorted(
            (row for row in similarities if row[0] != item and row[1] >= needed),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [(item, rank, *row) for rank, row in enumerate(ranked[:5], start=1)]
    behavior_df = create_log_df(
        spark, "behavior_log", [(user, item, 1, "pv", 0) for user, item in views]
    )
    assert to_multiset(related_items(behavior_df, min_shared=needed)) == to_multiset(
        expected
    )
