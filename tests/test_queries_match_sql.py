"""Test that every query with an exact result returns the same rows as its reference SQL."""

import sys

import pytest

from clickloom.plans import items, marketing, users
from clickloom.plans.catalog import QUERIES
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
REFERENCE_SQL |= {
    "hot_items_from_view": items.HOT_ITEMS_SQL,
    "abandoned_carts_stream": users.ABANDONED_CARTS_SQL,
    "marketing_by_channel_job": marketing.MARKETING_BY_CHANNEL_SQL,
}


@pytest.mark.parametrize("name", [name for name, sql in REFERENCE_SQL.items() if sql])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
