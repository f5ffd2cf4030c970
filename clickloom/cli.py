"""Command-line interface. See ``python -m clickloom --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from clickloom.functions.times import SlidingWindow
from clickloom.jobs import ads, ingest, items, logins, marketing, orders, pages, users
from clickloom.jobs.backfill import ANALYSES, backfill
from clickloom.plans.catalog import QUERIES
from clickloom.session import build_session
from clickloom.sinks.outputs import print_rows
from clickloom.sources.streams import (
    KafkaSource,
    ParquetFileSource,
    Source,
    TextFileSource,
)
from clickloom.streaming.job import StreamingJob, await_queries
from clickloom.workspace import temporary_tables

JOBS: dict[str, Callable[..., StreamingJob]] = {
    "ingest-topic": ingest.behavior_topic_job,
    "ingest-access-log": ingest.access_log_job,
    "ingest-feeds": ingest.csv_feeds_job,
    "hot-items": items.hot_items_job,
    "hot-items-changelog": items.hot_items_changelog_job,
    "hot-items-on-arrival": items.window_closing_job,
    "hot-pages": pages.hot_pages_job,
    "hot-pages-revised": pages.revised_pages_job,
    "behavior-dedup": users.behavior_dedup_job,
    "sessions": users.sessions_job,
    "abandoned-carts": users.abandoned_carts_job,
    "channel-counts": marketing.channel_counts_job,
    "channel-reach": marketing.channel_reach_job,
    "ad-blacklist": ads.ad_blacklist_job,
    "ad-cap-on-arrival": ads.arrival_cap_job,
    "province-clicks": ads.province_clicks_job,
    "province-clicks-uncapped": ads.uncapped_province_clicks_job,
    "login-bursts": logins.failure_burst_job,
    "login-bursts-on-arrival": logins.arrival_burst_job,
    "login-pairs": logins.failure_pattern_job,
    "login-pairs-on-arrival": logins.failure_arrival_job,
    "account-takeover": logins.account_takeover_job,
    "order-pay": orders.order_pay_job,
    "receipt-match": orders.receipt_match_job,
}

SOURCE_FORMATS = "text:FOLDER, numbered:FOLDER, parquet:FOLDER or kafka:SERVERS/TOPIC"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def parse_source(
    spec: str, batch_limit: int | None = None, consumer_options: Sequence[str] = ()
) -> Source:
    """Build a source from a command-line spec and optional ``NAME=VALUE`` Kafka consumer options."""
    source_type, _, location = spec.partition(":")
    limit_kwargs = {"batch_limit": batch_limit} if batch_limit else {}
    if source_type in ("text", "numbered") and location:
        return TextFileSource(
            location, numbered=source_type == "numbered", **limit_kwargs
        )
    if source_type == "parquet" and location:
        return ParquetFileSource(location, **limit_kwargs)
    if source_type == "kafka" and "/" in location:
        return KafkaSource(
            *location.rsplit("/", 1),
            **limit_kwargs,
            consumer=dict(option.partition("=")[::2] for option in consumer_options),
        )
    raise SystemExit(f"cannot read {spec!r}: a source is {SOURCE_FORMATS}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Behaviour analytics for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the ready-to-run queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser("query", help="run a query over stored logs")
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the folder of stored logs")
    query_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    query_parser.add_argument(
        "--output",
        help="the folder for the tables, reports and models that the query writes",
    )
    query_parser.set_defaults(run=_run_query)

    backfill_parser = subparsers.add_parser(
        "backfill", help="store the core results by day"
    )
    backfill_parser.add_argument(
        "--data", required=True, help="the folder of stored logs"
    )
    backfill_parser.add_argument("--output", required=True)
    backfill_parser.add_argument(
        "--analyses", nargs="+", choices=ANALYSES, default=list(ANALYSES)
    )
    backfill_parser.add_argument("--first-day", type=date.fromisoformat)
    backfill_parser.add_argument("--last-day", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--again", action="store_true", help="recompute days that are already finished"
    )
    backfill_parser.set_defaults(run=_run_backfill)

    job_subparsers = subparsers.add_parser("job", help="run a live job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, build_job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(
                name,
                help=_get_docstring_summary(build_job),
                description=inspect.getdoc(build_job),
            ),
            build_job,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, build_job: Callable[..., StreamingJob]
) -> None:
    """Add a command-line option for each parameter of a job's entry point. Durations are in seconds."""
    for name, parameter in _get_job_parameters(build_job).items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(
                flag,
                required=True,
                help="a folder" if name == "output" else SOURCE_FORMATS,
            )
        elif isinstance(default, SlidingWindow):
            parser.add_argument(
                flag, type=int, default=default.size, help="default: %(default)s"
            )
            parser.add_argument(
                "--slide", type=int, default=default.slide, help="default: %(default)s"
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=int, default=default, help="default: %(default)s"
            )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most files or messages that one batch takes",
    )
    parser.add_argument(
        "--consumer",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Kafka setting",
    )
    parser.add_argument(
        "--print",
        action="store_true",
        help="also print a few of the new rows of each output",
    )
    parser.add_argument(
        "--mode",
        choices=("follow", "catch-up", "finish"),
        default="follow",
        help="keep running; stop when the input is used up; or also declare it complete and close all windows",
    )
    parser.set_defaults(run=_run_job, build=build_job)


def _get_job_parameters(
    build_job: Callable[..., StreamingJob],
) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(build_job).parameters.items()
        if name != "spark"
    }


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {_get_docstring_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no outputs of its own; use --save to store its result"
        )
    with temporary_tables(_get_or_create_session()):
        result = query(
            _get_or_create_session(),
            options.data,
            **({"output": options.output} if options.output else {}),
        )
        if options.save:
            result.write.parquet(options.save)
        else:
            print_rows(result)


def _run_backfill(options: argparse.Namespace) -> None:
    date_range = options.first_day, options.last_day
    backfill(
        _get_or_create_session(),
        options.data,
        options.output,
        options.analyses,
        *date_range,
        again=options.again,
    )


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {}
    for name, parameter in _get_job_parameters(options.build).items():
        value = getattr(options, name)
        if parameter.annotation == Source:
            value = parse_source(value, options.batch_limit, options.consumer)
        elif parameter.annotation is SlidingWindow:
            value = SlidingWindow(value, options.slide)
        job_kwargs[name] = value
    job = options.build(_get_or_create_session(), **job_kwargs)
    if options.print:
        job.print_outputs()
    if options.mode == "follow":
        await_queries(job.start())
    elif options.mode == "catch-up":
        job.catch_up()
    else:
        job.finish()
