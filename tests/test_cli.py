"""Tests for the command-line interface and console output."""

import pytest

from clickloom.cli import JOBS, main, parse_source
from clickloom.jobs.orders import order_pay_job
from clickloom.plans.catalog import QUERIES
from clickloom.sources.streams import KafkaSource, ParquetFileSource
from tests.support import MIDNIGHT, InputDirectory, to_multiset


def test_list_command_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_help_lists_options(name, capsys):
    with pytest.raises(SystemExit):
        main(["job", name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_parses_source_spec():
    assert parse_source("kafka:a:9092,b:9092/clicks", 50) == KafkaSource(
        "a:9092,b:9092", "clicks", batch_limit=50
    )
    assert parse_source("parquet:hdfs://logs/in") == ParquetFileSource("hdfs://logs/in")
    with pytest.raises(SystemExit):
        parse_source("/logs/in")


def test_query_command_prints_or_saves_result(spark, data_dir, tmp_path, capsys):
    main(["query", "ad_cap_sweep", "--data", data_dir])
    assert "capped_users" in capsys.readouterr().out
    main(["query", "ad_cap_sweep", "--data", data_dir, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6


def test_job_command_runs_on_csv_files_with_custom_options(spark, tmp_path, capsys):
    input_dir = InputDirectory(tmp_path / "in")
    input_dir.deliver(
        [(1, 2, province, "town", MIDNIGHT) for province in ("north", "north", "south")]
    )
    options = [
        "--cap",
        "2",
        "--window",
        "10",
        "--slide",
        "5",
        "--mode",
        "finish",
        "--print",
    ]
    main(
        [
            "job",
            "province-clicks",
            "--source",
            f"text:{input_dir.folder}",
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/out/counts").drop("batch")
    assert to_multiset(counts_df) == to_multiset(
        [(MIDNIGHT + 5, "north", 2), (MIDNIGHT + 10, "north", 2)]
    )
    assert f"|counts|{MIDNIGHT + 5}|north" in capsys.readouterr().out


def test_console_sink_does_not_affect_stored_outputs(spark, tmp_path):
    input_dir = InputDirectory(tmp_path / "in")
    input_dir.deliver([(1, 7, "create", "", MIDNIGHT)])
    job = order_pay_job(spark, input_dir.source, tmp_path / "out")
    job.print_outputs()
    sink_progress = [
        progress.sink for query in job.finish() for progress in query.recentProgress
    ]
    assert [
        sink.numOutputRows
        for sink in sink_progress
        if "Console" in sink.description and sink.numOutputRows > 0
    ] == [1]
    assert to_multiset(job.read("verdicts")) == to_multiset(
        [(1, 7, "timeout", "warning")]
    )


def test_rejects_source_missing_required_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="needs the columns"):
        main(
            [
                "job",
                "hot-items",
                "--source",
                f"text:{tmp_path}",
                "--output",
                f"{tmp_path}/out",
            ]
        )
