"""Test that splitting hot keys changes the partitioning but never the result."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from clickloom.operators.ordered import (
    max_aggregate,
    nearest,
    total,
    with_following,
    with_preceding,
)
from clickloom.operators.skew import bucketize_hot_keys, find_hot_keys, salted_join
from tests.support import to_multiset, create_df

SCHEMA = "key string, time bigint, seq bigint, value bigint"


def make_skewed_rows(count=600):
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefgh")
    values = (rng.choice([None] * 30 + [seq]) for seq in range(count))
    return [
        (rng.choice(keys), rng.randint(-20, 20), seq, value)
        for seq, value in enumerate(values)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "one sequence"])
@pytest.mark.parametrize("scan", [with_preceding, with_following])
def test_running_aggregates_match_reference(spark, either_plan, scan, keys):
    rows = make_skewed_rows()
    value_col = col("value")
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda row: row[1:3], reverse=scan is with_following):
        values = values_by_key.setdefault(row[0] if keys else "", [])
        expected.append(
            (*row, values[-1], max(values), sum(values))
            if values
            else (*row, None, None, None)
        )
        values += [] if row[3] is None else [row[3]]
    result_df = scan(
        create_df(spark, SCHEMA, rows),
        keys,
        ["time", "seq"],
        a=nearest(value_col),
        b=max_aggregate(value_col),
        c=total(value_col),
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_keys_with_hash_collision_are_aggregated_separately(spark, split_hot_keys):
    df = spark.range(400).selectExpr(
        "if(id % 2 = 0, 5, NULL) AS a", "if(id % 2 = 1, 5, NULL) AS b", "id AS seq"
    )
    result_df = with_preceding(df, ["a", "b"], ["seq"], before=total(lit(1)))
    assert to_multiset(result_df, "seq", "before") == to_multiset(
        [(seq, seq // 2 or None) for seq in range(400)]
    )


def test_hot_key_with_identical_timestamps_is_split_into_small_buckets(
    spark, split_hot_keys
):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0L AS time", "id AS seq"
    )
    bucket_sizes = dict(
        bucketize_hot_keys(df, ["key"], ["time", "seq"])
        .groupBy("_piece")
        .count()
        .collect()
    )
    assert bucket_sizes.pop(None) == 20_000
    assert max(bucket_sizes.values()) < 3_000


def test_uniformly_distributed_keys_are_not_split(spark, split_hot_keys):
    df = spark.range(30_000).selectExpr("id % 5000 AS key", "id AS seq")
    assert bucketize_hot_keys(df, ["key"], ["seq"]) is None
    assert find_hot_keys(df, ["key"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, split_hot_keys, how):
    df = create_df(spark, SCHEMA, make_skewed_rows())
    lookup_df = create_df(
        spark,
        "key string, label string",
        [("hot", "x"), ("hot", "y"), ("a", "z"), ("unused", "u")],
    )
    assert find_hot_keys(df, ["key"])
    assert to_multiset(salted_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_empty_input_returns_empty_result(spark, split_hot_keys):
    assert (
        to_multiset(
            with_preceding(
                create_df(spark, SCHEMA, []), [], ["seq"], before=total(lit(1))
            )
        )
        == Counter()
    )
