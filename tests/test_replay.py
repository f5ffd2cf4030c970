"""Test archive replay and the shared checkpoint directory for intermediate data. All input is synthetic."""

from pathlib import Path

import pytest

from clickloom.jobs.orders import order_pay_job
from clickloom.jobs.users import behavior_dedup_job
from clickloom.sinks import files
from clickloom.sources.records import parse_feed
from clickloom.sources.schemas import LINE_SCHEMA
from clickloom.streaming.job import await_queries
from clickloom.streaming.replay import Archive, replay
from clickloom.workspace import (
    materialize,
    run_concurrently,
    get_checkpoint_dir,
    temporary_tables,
)
from tests import brute_force
from tests.support import MIDNIGHT, to_multiset, create_df, create_log_df


def test_event_time_replay_is_lossless_and_rejects_existing_output(spark, tmp_path):
    fields = [[1, 1, 2, 3], ["create", "pay"], ["", "p\r"]]
    rows = brute_force.random_log(1, 200, fields, disorder=500, start=200)
    lines = [(row[0], "orders.csv", ",".join(map(str, row[1:]))) for row in rows] + [
        (-1, "orders.csv", "")
    ]
    archive = Archive(
        parse_feed(create_df(spark, LINE_SCHEMA, lines), "order"),
        "epoch_s",
        as_text=True,
    )

    job = replay(order_pay_job, archive, output=str(tmp_path), batches=4, limit=10)
    assert to_multiset(job.read("verdicts").drop("label")) == to_multiset(
        brute_force.compute_order_statuses(rows, limit=10)
    )
    assert to_multiset(job.read("rejected"), "seq", "line") == to_multiset([(-1, "")])
    assert len(list(Path(job.progress_path("verdicts"), "commits").glob("[0-9]*"))) > 4
    with pytest.raises(FileExistsError):
        replay(order_pay_job, archive, output=str(tmp_path), limit=10)


def test_replay_performs_one_state_store_lookup_per_event(spark, monkeypatch):
    state_operators = []

    def await_and_record_progress(queries):
        await_queries(queries)
        state_operators.extend(
            op
            for query in queries
            for progress in query.recentProgress
            for op in progress.stateOperators
        )

    monkeypatch.setattr(
        "clickloom.streaming.job.await_queries", await_and_record_progress
    )
    events = [(user, 1, 1, "pv", MIDNIGHT + user) for user in range(100)]
    job = replay(
        behavior_dedup_job, Archive(create_log_df(spark, "behavior_log", events), "seq")
    )
    assert to_multiset(job.read("events")) == to_multiset(events)
    assert sum(op.numRowsRemoved for op in state_operators) == len(events)
    assert sum(op.customMetrics["rocksdbGetCount"] for op in state_operators) == len(
        events
    )


def test_checkpoint_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared"}.get
    )
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_temporary_tables_removes_only_tables_created_inside_context(spark):
    def materialize_and_get_path(_=None):
        return materialize(spark.range(1), "test").inputFiles()[0]

    existing_path = materialize_and_get_path()
    with temporary_tables(spark):
        temporary_paths = [
            materialize_and_get_path(),
            *run_concurrently(spark, materialize_and_get_path, [0]),
        ]
    assert [
        files.exists(spark, path)
        for path in (existing_path, *temporary_paths, materialize_and_get_path())
    ] == [True, False, False, True]
