"""Tests for text file source ordering and Kafka reader options. All records and settings are synthetic."""

import os
from datetime import UTC, datetime
from types import SimpleNamespace

from clickloom.cli import parse_source
from clickloom.jobs import ads, items, logins, orders
from clickloom.sources.schemas import LINE_SCHEMA
from clickloom.sources.streams import TextFileSource
from tests import brute_force
from tests.support import MIDNIGHT, to_multiset, create_df


def write_files_without_seq(directory, rows):
    """Split the rows, without ``seq``, across three files written in reverse order with the same modification time."""
    directory.mkdir()
    rows_per_file = len(rows) // 3 + 1
    for index, name in reversed(
        list(enumerate(["a [1].csv", "b%20{x}.csv", "c*.csv"]))
    ):
        lines = (
            ",".join(map(str, row[1:])) + "\n"
            for row in rows[index * rows_per_file : (index + 1) * rows_per_file]
        )
        (directory / name).write_text("".join(lines))
        os.utime(directory / name, (MIDNIGHT + 86400, MIDNIGHT + 86400))
    return str(directory)


def test_files_with_equal_mtime_produce_same_alerts_for_any_batch_limit(
    spark, tmp_path
):
    rows = brute_force.random_logins(1, count=90)
    input_dir = write_files_without_seq(tmp_path / "in", rows)
    results = []
    for limit in (None, 1, 2):
        job = logins.failure_arrival_job(
            spark,
            TextFileSource(input_dir, batch_limit=limit),
            tmp_path / f"out-{limit}",
        )
        job.catch_up()
        results.append(sorted(job.read("alerts").drop("msg").collect()))
    assert results[0] == results[1] == results[2] and len(
        {alert.seq for alert in results[0]}
    ) == len(results[0])
    expected = sorted(brute_force.find_failure_pairs(rows, by_arrival=True))
    assert [alert[1:] for alert in results[0]] == [alert[1:] for alert in expected]


def run_job_to_completion(build_job, spark, tmp_path, rows, **job_options):
    job = build_job(
        spark,
        TextFileSource(write_files_without_seq(tmp_path / "in", rows), batch_limit=2),
        tmp_path / "out",
        **job_options,
    )
    job.finish()
    return job


def test_failure_bursts_from_text_files(spark, tmp_path):
    rows = brute_force.random_logins(2)
    alerts_df = run_job_to_completion(
        logins.failure_burst_job, spark, tmp_path, rows
    ).read("alerts")
    assert to_multiset(alerts_df.drop("msg")) == to_multiset(
        [burst[:3] for burst in brute_force.find_failure_bursts(rows)]
    )


def test_failure_pairs_from_text_files(spark, tmp_path):
    rows = brute_force.random_logins(3)
    alerts_df = run_job_to_completion(
        logins.failure_pattern_job, spark, tmp_path, rows
    ).read("alerts")
    assert to_multiset(alerts_df.drop("seq", "msg")) == to_multiset(
        [pair[1:] for pair in brute_force.find_failure_pairs(rows)]
    )


def test_order_statuses_from_text_files(spark, tmp_path):
    rows = brute_force.random_orders(4)
    statuses_df = run_job_to_completion(
        orders.order_pay_job, spark, tmp_path, rows, limit=10, disorder=3
    ).read("verdicts")
    assert to_multiset(statuses_df, "order_id", "result") == to_multiset(
        [row[1:] for row in brute_force.compute_order_statuses(rows, limit=10)]
    )


def test_capped_clicks_from_text_files(spark, tmp_path):
    rows = brute_force.random_clicks(5)
    click_numbers = brute_force.number_clicks(rows)
    clicks_df = run_job_to_completion(
        ads.ad_blacklist_job, spark, tmp_path, rows, cap=9, disorder=3
    ).read("clicks")
    assert to_multiset(clicks_df.drop("seq", "day", "msg", "label")) == to_multiset(
        [row[1:] for row in rows if click_numbers[row[0]] <= 10]
    )


def test_hot_items_changelog_from_text_files(spark, tmp_path):
    rows = brute_force.random_log(6, 90, [[1], [1, 2, 3], [9], ["pv"]])
    ranking_df = run_job_to_completion(
        items.hot_items_changelog_job, spark, tmp_path, rows, disorder=3
    ).read("ranking")
    counts = brute_force.window_counts(
        [(row[2], row[-1]) for row in rows], items.ITEM_WINDOW
    )
    assert to_multiset(ranking_df) == to_multiset(brute_force.ranking(counts, 5))


def test_kafka_source_forwards_consumer_options_and_seq_is_unique_across_partitions(
    spark,
):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    records = [
        (b"", "t", partition, offset, datetime.now(UTC))
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    captured_options = {}
    mock_reader = SimpleNamespace(load=lambda: create_df(spark, schema, records))
    mock_reader.format, mock_reader.options = (
        lambda _: mock_reader,
        lambda **kwargs: captured_options.update(kwargs) or mock_reader,
    )

    source = parse_source(
        "kafka:broker:9092/t",
        10,
        ["group.id=shop", "sasl.jaas.config=password=made-up"],
    )
    assert (
        len(
            to_multiset(
                source.stream(SimpleNamespace(readStream=mock_reader), LINE_SCHEMA),
                "seq",
            )
        )
        == 4
    )
    assert "made-up" not in repr(source)
    assert captured_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "shop",
        "kafka.sasl.jaas.config": "password=made-up",
        "subscribe": "t",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 10,
    }
