"""Tests for versioned tables, incremental merges and backfills."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clickloom.jobs import merges
from clickloom.jobs.backfill import ANALYSES, backfill, open_result_table
from clickloom.sinks import files
from clickloom.sinks.outputs import append_batch, read_output
from clickloom.sinks.versioned import VersionedTable
from tests.support import (
    MIDNIGHT,
    create_arrow_table,
    to_multiset,
    create_df,
    create_log_df,
    numbered,
)

SCHEMA = "part bigint, value string"
EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id, value in ((0, "a"), (0, "a"), (1, "b")):
        append_batch(create_df(spark, SCHEMA, [(1, value)]), str(tmp_path), batch_id)
    assert to_multiset(read_output(spark, str(tmp_path), SCHEMA)) == to_multiset(
        [(1, "a"), (1, "b")]
    )


def test_replace_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA, "part")
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (-3, "c")]))
    table.replace(create_df(spark, SCHEMA, [(1, "x")]), [1, 2])
    assert to_multiset(
        VersionedTable(spark, tmp_path, SCHEMA, "part").read()
    ) == to_multiset([(1, "x"), (-3, "c")])
    with pytest.raises(ValueError, match="outside"):
        table.replace(create_df(spark, SCHEMA, [(-3, "y")]), [1])


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def interrupt_publish(*_):
        raise InterruptedError

    table = VersionedTable(spark, tmp_path, SCHEMA)
    table.replace(create_df(spark, SCHEMA, [(1, "a")]), step=1)
    monkeypatch.setattr(files, "publish", interrupt_publish)
    with pytest.raises(InterruptedError):
        table.replace(create_df(spark, SCHEMA, [(1, "b")]), step=2)
    reopened_table = VersionedTable(spark, tmp_path, SCHEMA)
    assert (to_multiset(reopened_table.read()), reopened_table.progress) == (
        to_multiset([(1, "a")]),
        {"step": 1},
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path, SCHEMA)
    second_writer = VersionedTable(spark, tmp_path, SCHEMA)
    first_writer.replace(create_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(create_df(spark, SCHEMA, [(1, "b")]))


def test_writer_with_history_disabled_deletes_only_its_own_old_versions(
    spark, tmp_path
):
    VersionedTable(spark, tmp_path, SCHEMA).replace(
        create_df(spark, SCHEMA, [(0, "earlier run")])
    )
    table = VersionedTable(spark, tmp_path, SCHEMA, keep_history=False)
    for value in "abcd":
        table.replace(create_df(spark, SCHEMA, [(0, value)]))
    assert to_multiset(spark.read.parquet(f"{tmp_path}/data"), "value") == to_multiset(
        [("earlier run",), ("c",), ("d",)]
    )


def test_late_order_event_does_not_overwrite_newer_state(spark, tmp_path):
    events = [(1, "pay", "second", 30), (1, None, "", 40)]
    events += [(1, "pay", None, 20), (1, "create", "", 10), (2, "pay", "x", 5)]
    for num_events in (2, 5, 5):
        table = merges.open_order_state_table(spark, tmp_path)
        merges.merge_order_events(
            table, create_log_df(spark, "order_log", events[:num_events])
        )
    states_df = table.read().drop("paid_seq", "last_seq", "bucket")
    assert to_multiset(states_df) == to_multiset(
        [(1, 10, 20, None, None, 40, 4), (2, None, 5, "x", "pay", 5, 1)]
    )
    assert table.version == 2


def test_late_event_rewrites_only_its_day_partition(spark, tmp_path):
    events = [
        (1, 5, 1, "pv", MIDNIGHT - 1),
        (1, 5, 1, "pv", MIDNIGHT),
        (1, 5, 1, "buy", MIDNIGHT - 1),
    ]
    table = merges.open_item_counts_table(spark, tmp_path)
    merges.merge_item_counts(table, create_log_df(spark, "behavior_log", events[:2]))
    original_files = table.read([NEW_YEAR]).inputFiles()
    for _ in range(2):
        merges.merge_item_counts(table, create_log_df(spark, "behavior_log", events))
    assert to_multiset(table.read()) == to_multiset(
        [(EVE, 5, 1, 0, 0, 1), (NEW_YEAR, 5, 1, 0, 0, 0)]
    )
    assert table.read([NEW_YEAR]).inputFiles() == original_files


def test_blacklist_merge_is_idempotent_and_order_independent(spark, tmp_path):
    eve_clicks, new_year_clicks = (
        [(1, 2, "", "", second)] * num_clicks
        for second, num_clicks in ((MIDNIGHT - 1, 3), (MIDNIGHT, 5))
    )
    table = merges.open_blacklist_table(spark, tmp_path)
    merges.merge_offenders(
        table,
        create_log_df(spark, "ad_click_log", new_year_clicks[:3]),
        cap=2,
        before=NEW_YEAR,
    )
    for clicks in (new_year_clicks, eve_clicks + new_year_clicks, eve_clicks):
        merges.merge_offenders(
            table, create_log_df(spark, "ad_click_log", clicks), cap=2
        )
    assert to_multiset(table.read()) == to_multiset([(1, 2, EVE, NEW_YEAR, 2, 4)])


def write_login_failures(data_dir, offsets_from_midnight):
    data_dir.mkdir()
    rows = numbered(
        [(1, "", "fail", MIDNIGHT + second) for second in offsets_from_midnight]
    )
    pq.write_table(
        create_arrow_table("login_log", rows), data_dir / "login_log.parquet"
    )
    return str(data_dir)


def test_backfill_reads_across_midnight_skips_completed_days_and_reprocesses_selected_days(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    initial_dir = write_login_failures(tmp_path / "before", [-2, -1, 0])
    updated_dir = write_login_failures(tmp_path / "after", [-3, -2, -1, 0, 1])

    def run_backfill(data_dir, **options):
        backfill(spark, data_dir, output_dir, ["login_pairs"], **options)
        return dict(
            open_result_table(spark, output_dir, "login_pairs")
            .read()
            .groupBy("day")
            .count()
            .collect()
        )

    assert run_backfill(initial_dir, first_day=NEW_YEAR) == {NEW_YEAR: 1}
    assert (
        run_backfill(initial_dir, days_per_step=1)
        == run_backfill(initial_dir)
        == {EVE: 1, NEW_YEAR: 1}
    )
    assert open_result_table(spark, output_dir, "login_pairs").version == 2
    for _ in range(2):
        assert run_backfill(
            updated_dir, first_day=NEW_YEAR, last_day=NEW_YEAR, again=True
        ) == {EVE: 1, NEW_YEAR: 2}
    assert open_result_table(spark, output_dir, "login_pairs").version == 4


def test_incremental_backfills_match_full_backfill(spark, tmp_path):
    # Two batches per table: the rows available on December 31, then the rows that arrive afterwards, including late data.
    batches_by_table = {
        "behavior_log": (
            [
                (1, 5, 1, "pv", MIDNIGHT - 60),
                (1, 5, 1, "pv", MIDNIGHT * 1000),
                (1, 5, 1, "pv", 2**63 - 1),
            ],
            [(1, 6, 1, "pv", MIDNIGHT + 7200)],
        ),
        "ad_click_log": (
            [(1, 2, "", "", MIDNIGHT - 9)] * 100,
            [(1, 2, "", "", MIDNIGHT - 5)],
        ),
        "login_log": ([(1, "", "fail", MIDNIGHT - 1)], [(1, "", "fail", MIDNIGHT)]),
        "order_log": (
            [(order, "create", "", MIDNIGHT - 300) for order in (1, 2)],
            [(1, "pay", "x", MIDNIGHT + 300)],
        ),
    }

    def run_backfill(num_batches, output_name):
        data_dir = tmp_path / f"{output_name}-{num_batches}"
        data_dir.mkdir()
        for table, batches in batches_by_table.items():
            pq.write_table(
                create_arrow_table(table, numbered(sum(batches[:num_batches], []))),
                data_dir / f"{table}.parquet",
            )
        backfill(spark, str(data_dir), f"{tmp_path}/{output_name}")
        result_dfs = {
            name: open_result_table(spark, f"{tmp_path}/{output_name}", name).read()
            for name in ANALYSES
        }
        return {
            name: to_multiset(df.withColumn("day", df.day.cast("string")))
            for name, df in result_dfs.items()
        }

    assert [rows.total() for rows in run_backfill(1, "nightly").values()] == [
        24,
        0,
        0,
        2,
    ]
    incremental_results = run_backfill(2, "nightly")
    assert incremental_results == run_backfill(2, "fresh") and [
        rows.total() for rows in incremental_results.values()
    ] == [36, 1, 1, 1]


def test_backfill_validates_all_schemas_before_writing(spark, tmp_path):
    data_dir = write_login_failures(tmp_path / "data", [0, 1])
    pq.write_table(
        create_arrow_table("seq long, order_id string", [(1, "x")]),
        f"{data_dir}/order_log.parquet",
    )
    with pytest.raises(ValueError, match="order_id should be bigint but is string"):
        backfill(
            spark, data_dir, str(tmp_path / "out"), ["login_pairs", "order_timeouts"]
        )
    assert not (tmp_path / "out").exists()
