"""Tests for parsing and loading raw input. All lines are synthetic, including the malformed ones."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.jobs import ingest, strict_load
from clickloom.sources.records import (
    filter_valid_records,
    parse_access_log,
    parse_feed,
    parse_messages,
)
from clickloom.sources.schemas import FEED_SCHEMAS, LINE_SCHEMA
from clickloom.sources.streams import TextFileSource, from_kafka
from clickloom.workspace import session_settings
from tests.support import (
    MIDNIGHT,
    InputDirectory,
    to_multiset,
    create_df,
    create_log_df,
    numbered,
    count_state_rows,
)

INGESTED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def make_access_log_line(timestamp="01/01/2025:00:00:00", offset="+0800", url="/"):
    return f"192.0.2.1 - - {timestamp} {offset} GET {url}"


def make_lines_df(spark, lines):
    return create_df(spark, LINE_SCHEMA, numbered([("a.log", line) for line in lines]))


def test_csv_fields_are_neither_trimmed_nor_unquoted(spark):
    expected = {
        "+7,create,,-5": (7, "", -5),
        '007,pay," x",9,extra': (7, '" x"', 9),
        f"{2**63 - 1},pay,岚,{-(2**63)}": (2**63 - 1, "岚", -(2**63)),
        **dict.fromkeys(["", "7,pay,x", "7;pay;x;9"], "short"),
        **dict.fromkeys(
            [
                f"{2**63},pay,x,9",
                " 7,pay,x,9",
                '"7",pay,x,9',
                "7,pay,x,9.0",
                "7,pay,x,",
            ],
            "bad_number",
        ),
        **dict.fromkeys(
            ["٧,pay,x,9", "7,pay,x,9\n", "7,pay,x,9\r", "+,pay,x,9", "7,pay,x,1e3"],
            "bad_number",
        ),
    }
    parsed_rows = parse_feed(make_lines_df(spark, expected), "order").collect()
    assert {
        row.line: row.reason or (row.order_id, row.pay_id, row.epoch_s)
        for row in parsed_rows
    } == expected


def test_access_log_parser_applies_utc_offset_and_rejects_invalid_timestamps(spark):
    invalid_timestamps = [
        "31/02/2024:00:00:00",
        "29/02/2023:00:00:00",
        "01/01/2025:24:00:00",
        "01/01/2025:00:00:60",
    ]
    expected = {
        make_access_log_line(): MIDNIGHT,
        make_access_log_line(
            "31/12/2024:11:00:00", "-0500", "/ HTTP/1.1 200"
        ): MIDNIGHT,
        make_access_log_line("31/12/2024:15:30:00", "-0030"): MIDNIGHT,
        make_access_log_line("29/02/2024:00:00:00", "+0000"): 1709164800,
        **{
            make_access_log_line(ts): "bad_time"
            for ts in [*invalid_timestamps, "1/1/2025:00:00:00", "01/Jan/2025:00:00:00"]
        },
        **{
            make_access_log_line(offset=offset): "bad_time"
            for offset in ["local", "0800", "+0860", "+2500", "+08:00"]
        },
        make_access_log_line().replace(" ", "  ", 1): "bad_time",
        **dict.fromkeys(
            [
                "",
                make_access_log_line(url=""),
                make_access_log_line().replace(" ", "\t"),
            ],
            "short",
        ),
    }
    parsed_rows = parse_access_log(make_lines_df(spark, expected)).collect()
    assert {
        row.line: row.reason or row.epoch_ms / 1000 for row in parsed_rows
    } == expected


def test_kafka_records_parse_as_messages_and_as_lines(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    values = [b"1,2,3,pv,4", None, b"1,2,3,p\xff,4"]
    records_df = from_kafka(
        create_df(
            spark,
            schema,
            [(None, value, "t", 0, n, INGESTED_AT) for n, value in enumerate(values)],
        )
    )
    messages_df = parse_messages(
        records_df.select("msg_offset", "msg_value"), "behavior"
    )
    assert dict(messages_df.select("msg_offset", "reason").collect()) == {
        0: None,
        1: "no_value",
        2: "not_utf8",
    }
    lines_df = records_df.where("seq < 2").select("seq", "file_name", "line")
    assert to_multiset(
        filter_valid_records(parse_feed(lines_df, "behavior"))
    ) == to_multiset([(0, 1, 2, 3, "pv", 4)])


def test_deduplicates_redelivered_topic_messages_regardless_of_age(spark, tmp_path):
    input_dir = InputDirectory(tmp_path / "in", "behavior_topic")
    valid_msg = (0, 0, INGESTED_AT, f"1,2,3,,{MIDNIGHT}".encode())
    invalid_msg = (1, 0, INGESTED_AT, b"\xff")
    week_later_msg = (2, 0, INGESTED_AT.replace(day=8), valid_msg[3])
    for batch in (
        [valid_msg, valid_msg, invalid_msg, week_later_msg],
        [valid_msg, invalid_msg, week_later_msg, (0, 1, INGESTED_AT, b"1,2,3,pv,0")],
    ):
        input_dir.deliver(batch)
        job = ingest.behavior_topic_job(spark, input_dir.source, tmp_path / "out")
        assert count_state_rows(job.catch_up()) == 1
    expected = [
        (0, 0, "", date(2025, 1, 1)),
        (0, 2, "", date(2025, 1, 1)),
        (1, 0, "pv", date(1970, 1, 1)),
    ]
    assert to_multiset(
        job.read("behavior"), "msg_partition", "msg_offset", "behavior", "day"
    ) == to_multiset(expected)
    assert to_multiset(job.read("rejected")) == to_multiset(
        [(0, 1, "not_utf8", b"\xff")]
    )


def test_text_log_ingest_preserves_line_order_across_splits_and_is_idempotent(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "access.log").write_text(
        "\r\n".join([*(make_access_log_line(url=f"/{n}") for n in range(300)), "junk"])
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    for _ in range(2):
        job = ingest.access_log_job(
            spark, TextFileSource(tmp_path / "in"), tmp_path / "out"
        )
        with session_settings(spark, small_split_conf):
            job.catch_up()
    requests = job.read("requests").orderBy("seq").collect()
    assert [row.url for row in requests] == [f"/{n}" for n in range(300)]
    assert len({row.seq for row in requests}) == 300
    assert to_multiset(job.read("rejected").drop("seq")) == to_multiset(
        [("access.log", "short", "junk")]
    )


def test_strict_mode_fails_on_malformed_line_without_writing_batch(spark, tmp_path):
    log_dir = InputDirectory(tmp_path / "logs")
    feed_dirs = {feed: InputDirectory(tmp_path / feed) for feed in FEED_SCHEMAS}
    log_dir.deliver(numbered([(make_access_log_line(),), ("junk",)]))
    feed_dirs["order"].deliver(numbered([("1,create,,5",), ("junk",)]))
    jobs = {
        "requests": ingest.access_log_job(
            spark, log_dir.source, tmp_path / "a", strict=True
        ),
        "order": ingest.csv_feeds_job(
            spark,
            *(feed_dir.source for feed_dir in feed_dirs.values()),
            tmp_path / "b",
            strict=True,
        ),
    }
    for output, job in jobs.items():
        with pytest.raises(StreamingQueryException, match="malformed line"):
            job.catch_up()
        assert job.read(output).isEmpty()


def test_quarantine_reports_counts_per_source(spark, tmp_path):
    csv_df = create_log_df(
        spark,
        "csv_lines",
        [("login", "a", "1,,fail,5"), ("login", "a", "x,,fail,5"), ("cart", "b", "")],
    )
    rejected_df = ingest.quarantine_bad_lines(
        csv_df, make_lines_df(spark, [make_access_log_line()]), str(tmp_path)
    )
    assert to_multiset(rejected_df, "seq", "reason") == to_multiset(
        [(20, "bad_number"), (30, "unknown_feed")]
    )
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "csv_lines": {"read": 3, "accepted": 1, "rejected": 2},
        "access_lines": {"read": 1, "accepted": 1, "rejected": 0},
    }


def test_rerun_loads_repaired_file_and_skips_already_loaded_file(spark, tmp_path):
    def load(last_line):
        rows = [
            ("login", "sound", "1,,fail,5"),
            ("order", "torn", "1,create,,5"),
            ("order", "torn", last_line),
        ]
        return to_multiset(
            strict_load.load_valid_files(
                create_df(spark, "csv_lines", numbered(rows)), str(tmp_path)
            )
        )

    assert load("1,pa") == to_multiset(
        [("sound", 1, 0, None, 1), ("torn", 2, 1, 30, 0)]
    )
    assert strict_load.read_loaded_feed(spark, tmp_path, "order").isEmpty()
    assert load("1,pay,p,6") == to_multiset([("torn", 2, 0, None, 2)])
    assert [
        strict_load.read_loaded_feed(spark, tmp_path, feed).count()
        for feed in ("login", "order")
    ] == [1, 2]


def test_load_interrupted_before_log_write_recovers_without_duplicates(
    spark, tmp_path, monkeypatch
):
    lines_df = create_df(spark, "csv_lines", [(1, "login", "a", "1,,fail,5")])
    original_append = strict_load.append_batch

    def fail_on_load_log_write(df, path, batch_id):
        if path.endswith("load_log"):
            raise InterruptedError
        return original_append(df, path, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(strict_load, "append_batch", fail_on_load_log_write)
        strict_load.load_valid_files(lines_df, str(tmp_path))
    assert to_multiset(
        strict_load.load_valid_files(lines_df, str(tmp_path))
    ) == to_multiset([("a", 1, 0, None, 1)])
    assert strict_load.read_loaded_feed(spark, tmp_path, "login").count() == 1
