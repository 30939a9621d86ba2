"""Command-line interface. See `python -m footfall --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from footfall import catalog
from footfall.jobs import product_table, release, reports, restatement
from footfall.jobs.action_table import (
    FeedArchive,
    NormalizedLog,
    IncompleteErasureError,
    erase_users,
)
from footfall.jobs.session_table import SessionTable
from footfall.jobs.user_table import UserTable, get_deleted_users
from footfall.plans.tasks import TaskError, load_task
from footfall.schemas import SchemaError
from footfall.sources.jdbc import Database
from footfall.sources.tables import Tables
from footfall.spark import SettingError, build_session
from footfall.streaming import alerts, ingest, sessions, trends
from footfall.streaming.job import LateInputError, batch_bytes

_FEED_STREAMS = {
    "ingest": ingest.FeedIngest,
    "visits": sessions.LiveVisits,
    "category-trend": trends.CategoryTrend,
    "top-keywords": trends.TopKeywords,
    "unpaid-orders": alerts.UnpaidOrders,
}
_LOG_STREAMS = {
    "sessions": sessions.LiveSessions,
    "report": sessions.LiveReport,
    "city-traffic": trends.CityTraffic,
    "click-floods": alerts.ClickFloodAlerts,
}


def _query(tables: Tables, options: argparse.Namespace) -> None:
    """Run a predefined query and show the result or write it to Parquet."""
    result = catalog.queries()[options.name](
        tables.spark, tables.folder, **options.arguments
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _report(tables: Tables, options: argparse.Namespace) -> None:
    """Run a task defined in the database and append its report row to the database."""
    reports.run_task(
        tables, Database.configured(tables.spark), options.task_id, options.on_bad_time
    )


def _report_all(tables: Tables, _: argparse.Namespace) -> None:
    """Run all tasks in the database that have no report row yet."""
    reports.run_all_tasks(tables, Database.configured(tables.spark))


def _export(tables: Tables, options: argparse.Namespace) -> None:
    """Append the sessions matching a task's filters to a database table."""
    reports.export_sessions(
        tables, Database.configured(tables.spark), options.task_id, options.table
    )


def _daily_report(tables: Tables, options: argparse.Namespace) -> None:
    """Write the daily report for a date or date range (default: yesterday)."""
    report_table = reports.daily_report_table(tables.spark, options.path)
    reports.run_daily_report(
        tables,
        report_table,
        options.first,
        options.last,
        backfill_name=options.backfill_name,
    )
    report_table.read().orderBy("date", ascending=False).select(
        "date", "session_count"
    ).show()


def _normalize(tables: Tables, options: argparse.Namespace) -> None:
    """Write the action log as a typed table partitioned by date."""
    NormalizedLog(tables.spark, options.path).load(
        tables.actions(), options.fail_on_bad_time
    )


def _erase(tables: Tables, options: argparse.Namespace) -> None:
    """Remove deleted users' actions from a log written by `normalize`."""
    try:
        counts = erase_users(
            NormalizedLog(tables.spark, options.path).table,
            get_deleted_users(tables.user_updates()),
        )
    except IncompleteErasureError as error:
        error.counts.orderBy("date").show(1000)
        raise
    counts.orderBy("date").show(1000)


def _ingest(tables: Tables, options: argparse.Namespace) -> None:
    """Ingest new feed messages into an action table."""
    FeedArchive(tables.spark, options.path).load(tables.feed())


def _merge_sessions(tables: Tables, options: argparse.Namespace) -> None:
    """Merge one complete day of the feed into a session table bootstrapped from the action log."""
    table = SessionTable(tables.spark, options.path)
    table.initialise(tables.actions())
    table.merge_day(tables.feed(), options.day)


def _upsert_users(tables: Tables, options: argparse.Namespace) -> None:
    """Apply profile updates to a user table bootstrapped from the existing profiles."""
    table = UserTable(tables.spark, options.path)
    table.initialise(tables.users())
    table.apply(tables.user_updates())


def _products(tables: Tables, options: argparse.Namespace) -> None:
    """Write a product table derived from the action log."""
    product_table.product_table(tables.spark, options.path).replace(
        product_table.derive_products(tables.actions())
    )


def _release(tables: Tables, options: argparse.Namespace) -> None:
    """Publish sessions with IDs removed and rare user attributes suppressed."""
    release.publish(
        tables.actions(),
        tables.users(),
        release.release_table(tables.spark, options.path),
    )


def _restate(tables: Tables, options: argparse.Namespace) -> None:
    """Record all task reports in a ledger and restate them to reflect the feed and profile updates."""
    ledger = restatement.ReportLedger(tables.spark, options.path)
    restatement.restate_with_arrivals(ledger, tables).orderBy("task_id").show(1000)


def _stream(tables: Tables, options: argparse.Namespace) -> None:
    """Run or resume a streaming job until all available input is processed, or indefinitely with --every."""
    job_args = []
    if options.job == "report":
        job_args.append(load_task(tables.tasks(), options.task_id))
    if options.job in ("report", "city-traffic"):
        job_args.append(tables.users())
    job = {**_FEED_STREAMS, **_LOG_STREAMS}[options.job](
        tables.spark, options.path, *job_args
    )
    read_stream = (
        tables.feed_stream if options.job in _FEED_STREAMS else tables.action_stream
    )
    stream = read_stream(
        maxBytesPerTrigger=options.batch_bytes or batch_bytes(tables.spark)
    )
    if options.every:
        job.watch(job.start(stream, processingTime=options.every))
    else:
        job.catch_up(stream).show(truncate=40)


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is not a real yyyy-MM-dd") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Session analytics for a web shop's click log."
    )
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="read <FOLDER>/<table>.parquet rather than the catalog",
    )
    parser.add_argument("--hive", action="store_true", help="use the Hive catalog")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, log=None)
        for positional in positionals:
            subparser.add_argument(
                positional,
                type={"task_id": int, "day": _parse_date}.get(positional, str),
            )
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=sorted(catalog.queries()), metavar="name")
    query_parser.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        metavar="JSON",
        help='such as {"task_id": 3}',
    )
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="write Parquet to this new folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    report_parser = add_command("report", _report, "task_id")
    report_parser.add_argument(
        "--on-bad-time", choices=("drop", "fail"), default="drop"
    )
    report_all_parser = add_command("report-all", _report_all)
    export_parser = add_command("export", _export, "task_id", "table")
    daily_parser = add_command("daily-report", _daily_report, "path")
    daily_parser.add_argument("first", nargs="?", type=_parse_date)
    daily_parser.add_argument("last", nargs="?", type=_parse_date)
    daily_parser.add_argument(
        "--backfill-name", default="", help="resume the stopped backfill of this name"
    )
    for command_parser in (
        report_parser,
        report_all_parser,
        export_parser,
        daily_parser,
    ):
        command_parser.add_argument(
            "--log",
            metavar="PATH",
            help="read the log that `normalize` has stored there",
        )

    add_command("normalize", _normalize, "path").add_argument(
        "--fail-on-bad-time", action="store_true"
    )
    add_command("erase", _erase, "path")
    add_command("ingest", _ingest, "path")
    add_command("merge-sessions", _merge_sessions, "path", "day")
    add_command("upsert-users", _upsert_users, "path")
    add_command("products", _products, "path")
    add_command("release", _release, "path")
    add_command("restate", _restate, "path")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=[*_FEED_STREAMS, *_LOG_STREAMS])
    stream_parser.add_argument("path")
    stream_parser.add_argument(
        "--task-id", type=int, default=1, help="the task of the job `report`"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='the time between micro-batches, such as "1 minute"',
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="the most input in a micro-batch; 256 MB a core by default",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "query":
        accepted_params = list(
            inspect.signature(catalog.queries()[options.name]).parameters
        )[2:]
        if (
            not isinstance(options.arguments, dict)
            or options.arguments.keys() - accepted_params
        ):
            parser.error(
                f"--arguments for {options.name} must be a JSON object with keys among {accepted_params}"
            )
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf),
        hive=options.hive,
    )
    normalized_actions = (
        NormalizedLog(spark, options.log).actions() if options.log else None
    )
    try:
        options.run(Tables(spark, options.data, normalized_actions), options)
    except (
        AnalysisException,
        LateInputError,
        SchemaError,
        SettingError,
        TaskError,
        IncompleteErasureError,
    ) as error:
        print(f"footfall: {error}", file=sys.stderr)
        return 1
    return 0
