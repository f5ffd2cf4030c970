"""Test that the physical plans of batch queries avoid scalability bottlenecks."""

import re

import pytest

from clickloom.plans.catalog import QUERIES

LAZY_QUERIES = [
    "hot_items",
    "hot_pages",
    "marketing_by_channel",
    "ad_clicks_by_province",
    "login_detector_comparison",
    "order_pay_hourly",
    "page_views_lost_to_lateness",
    "request_rate_alerts",
    "topic_offset_audit",
]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, data_dir, split_hot_keys, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir), capsys)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin|SinglePartition",
        plan,
    )


def test_ranking_uses_predicate_pushdown_column_pruning_and_partial_window_limit(
    spark, data_dir, capsys
):
    plan = get_query_plan(QUERIES["hot_items"](spark, data_dir), capsys)
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    assert "row_number(), 5, Partial" in plan


def test_click_cap_applies_partial_window_limit_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 100, Partial" in get_query_plan(
        QUERIES["ad_clicks_by_province"](spark, data_dir), capsys
    )
