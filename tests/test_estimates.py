"""Tests that approximate queries stay within their documented error bounds."""

import bisect

import pytest

from clickloom.plans import ads, items, marketing, orders, pages
from tests.support import connect_database


def run_reference_sql(sql, data_dir):
    with connect_database(data_dir) as connection:
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize(
    ("query", "sql", "estimated"),
    [
        (items.approx_unique_visitors, items.EXACT_UNIQUE_VISITORS_SQL, 1),
        (marketing.approx_channel_reach_stream, marketing.EXACT_CHANNEL_REACH_SQL, 1),
        (ads.approx_ad_reach_rollup, ads.EXACT_AD_REACH_SQL, 2),
    ],
    ids=["category visitors", "channel reach", "ad reach"],
)
def test_distinct_counts_are_within_five_percent(
    spark, data_dir, query, sql, estimated
):
    for approx_row, exact_row in zip(
        sorted(query(spark, data_dir).collect()),
        sorted(run_reference_sql(sql, data_dir)),
        strict=True,
    ):
        assert approx_row[:-estimated] == exact_row[:-estimated]
        assert approx_row[-estimated:] == pytest.approx(
            exact_row[-estimated:], rel=0.05, abs=3
        )


def test_finds_all_heavy_hitter_urls_and_excludes_infrequent_urls(spark, data_dir):
    heavy_hitters = {
        (row.day, row.url): row
        for row in pages.approx_heavy_urls(spark, data_dir).collect()
    }
    for day, url, count, total in run_reference_sql(
        pages.EXACT_DAILY_URL_COUNTS_SQL, data_dir
    ):
        row = heavy_hitters.pop((day, url), None)
        if row is None:
            assert count < 0.005 * total
        else:
            assert (
                count >= 0.004 * total
                and abs(row.cnt - count) <= 0.001 * total
                and row.day_total == total
            )
    assert not heavy_hitters


def test_wait_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    waits_by_day = dict(run_reference_sql(orders.EXACT_DAILY_WAITS_SQL, data_dir))
    rows = orders.approx_pay_wait_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(waits_by_day)
    for day, percentile, count, wait in rows:
        waits = waits_by_day[day]
        ranks = range(
            bisect.bisect_left(waits, wait) + 1, bisect.bisect_right(waits, wait) + 1
        )
        assert count == len(waits)
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )
