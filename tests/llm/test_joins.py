"""Tests that the skew-aware join matches a plain left join without sending a hot key to a single task."""

from pyspark.sql.functions import col, spark_partition_id, when

from clickloom.llm.joins import skew_aware_left_join
from clickloom.workspace import session_settings
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import to_multiset, create_df


def test_hot_and_null_keys_are_spread_across_partitions(spark, split_hot_keys):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    skewed_df = with_conflicting_columns(
        spark.range(3000, numPartitions=6).select(join_key.alias("key"))
    )
    lookup_df = create_df(
        spark, "key bigint, found bigint", [(n, 2 * n) for n in range(1000)]
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = skew_aware_left_join(skewed_df, lookup_df, ["key"])
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert max(to_multiset(joined_df.select(spark_partition_id())).values()) < 500
    assert_native_plan(joined_df)
