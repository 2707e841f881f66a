"""The command line: `python -m reelmill COMMAND`, or `spark-submit reelmill/__main__.py COMMAND` on a cluster."""

import argparse
import inspect
import os
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.lake import accounts, deliveries, publishing
from reelmill.lake.refresh import STAGES, refresh
from reelmill.lake.versions import ReportVersions
from reelmill.lake.zones import (
    DELIVERY_KEYS,
    SOURCE_FORMATS,
    CleanedZone,
    RawZone,
    UnfinishedDataset,
    source_paths,
)
from reelmill.plans.registry import STREAM_JOBS, TABLE_JOBS
from reelmill.schemas import CRITIC_REVIEWS, DELIVERED_LINES
from reelmill.session import build_session
from reelmill.sources.feeds import open_feed
from reelmill.sources.files import stream_csv
from reelmill.sources.folders import OverlappingPaths
from reelmill.sources.stores import RenamingStore, Store, open_store
from reelmill.streaming.outlet import Outlet, await_all
from reelmill.streaming.producer import publish_reviews
from reelmill.streaming.reports import start_dashboard


class UsageError(Exception):
    """The arguments parse, but do not fit the job."""


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _key_value_option(metavar: str, description: str) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": metavar,
        "help": description,
    }


OPTIONS = {
    "source": {
        "help": "folder with reviews.json, movies.json, movie_catalog.csv and critic_reviews.csv"
    },
    "file": _key_value_option(
        "DATASET=NAME", "another file name for a dataset in the source folder"
    ),
    "declared-only": {
        "action": "store_true",
        "help": "leave undeclared columns in the raw zone",
    },
    "single-line": {
        "action": "store_true",
        "help": "split large CSV files; they must have no quoted line breaks",
    },
    "raw": {"help": "folder of the raw zone"},
    "cleaned": {"help": "folder of the cleaned zone"},
    "target": {"help": "folder or jdbc: URL for report tables"},
    "jdbc-option": _key_value_option(
        "NAME=VALUE", "a JDBC option, such as user=reports"
    ),
    "password-env": {
        "metavar": "VARIABLE",
        "help": "environment variable that holds the database password",
    },
    "table": _key_value_option("REPORT=TABLE", "another table name for a report"),
    "column": _key_value_option(
        "REPORT.COLUMN=NAME", "another name for a column of a report"
    ),
    "run-id": {"help": "names this refresh; the same id resumes it"},
    "stop-after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "the last stage to run",
    },
    "dataset": {
        "choices": list(DELIVERY_KEYS),
        "help": "the cleaned table to merge into",
    },
    "lines": {
        "help": "Parquet table of delivered lines: line_id, delivery_date, line_text"
    },
    "review-lines": {"help": "Parquet table of delivered review lines"},
    "movie-lines": {"help": "Parquet table of delivered movie lines"},
    "into": {"help": "folder of the new cleaned zone"},
    "csv": {"help": "header CSV file, or folder of such files, with critic reviews"},
    "feed": {"help": "kafka://host:port/topic, or a folder"},
    "feed-option": _key_value_option(
        "NAME=VALUE", "an option of the Kafka connector or the file source"
    ),
    "output": {
        "help": "shared folder for tables and checkpoints; the same folder resumes a job"
    },
    "interval": {
        "help": "keep running with this trigger interval, such as '30 seconds'"
    },
    "lateness": {
        "help": "forget periods this far behind the stream, such as '1 hour'; bounds a job's state"
    },
    "latest-only": {
        "action": "store_true",
        "help": "replace each report's snapshot instead of appending it",
    },
    "data": {"help": "folder with the input tables as <name>.parquet"},
    "rows": {"type": int, "default": 20, "help": "how many result rows to print"},
}
_READ_OPTIONS = ("declared-only", "single-line")
_DATABASE_OPTIONS = ("jdbc-option", "password-env", "table", "column")


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the source files into the raw zone."""
    raw = _open_raw_zone(spark, args)
    raw.land(_resolve_source_paths(args))
    _show_audit(accounts.audit_landing(raw))


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the cleaned zone from the raw zone."""
    raw = _open_raw_zone(spark, args)
    cleaned = CleanedZone(spark, args.cleaned)
    cleaned.build(raw)
    _show_audit(accounts.audit_cleaning(cleaned))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the nine report tables from the cleaned zone."""
    stored = publishing.publish_reports(
        CleanedZone(spark, args.cleaned), _open_target_store(spark, args)
    )
    _show_audit(accounts.audit_reports(stored))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land, clean and report in order, skipping the stages that this run has finished."""
    zones = (
        _open_raw_zone(spark, args),
        CleanedZone(spark, args.cleaned),
        _open_target_store(spark, args),
    )
    executed = refresh(
        _resolve_source_paths(args),
        *zones,
        run_id=args.run_id,
        stop_after=args.stop_after,
    )
    print("Stages run:", ", ".join(executed) or "none")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert delivered lines into a cleaned table."""
    lines = spark.read.schema(DELIVERED_LINES).parquet(args.lines)
    deliveries.merge_deliveries(CleanedZone(spark, args.cleaned), args.dataset, lines)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each new day's deliveries, and publish a dated version of the nine reports."""
    paths = {"reviews": args.review_lines, "movies": args.movie_lines}
    lines = {
        name: spark.read.schema(DELIVERED_LINES).parquet(path)
        for name, path in paths.items()
    }
    days = ReportVersions(_open_target_store(spark, args)).run(
        CleanedZone(spark, args.cleaned), lines
    )
    print("Days published:", ", ".join(map(str, days)) or "none")


def _fold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a new cleaned zone in which all merged deliveries are plain rows."""
    CleanedZone(spark, args.cleaned).fold_into(CleanedZone(spark, args.into))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the critic reviews in CSV files to the feed."""
    feed = open_feed(spark, args.feed, dict(args.feed_option))
    outlet = Outlet(spark, args.output, interval=args.interval)
    reviews = stream_csv(
        spark, args.csv, CRITIC_REVIEWS, multi_line=not args.single_line
    )
    publish_reviews(reviews, feed, outlet).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming jobs on the feed; without names, the three live dashboard reports."""
    if unknown := set(args.jobs) - set(STREAM_JOBS):
        raise UsageError(f"unknown streaming jobs: {', '.join(sorted(unknown))}")
    messages = open_feed(spark, args.feed, dict(args.feed_option)).subscribe()
    store = _open_target_store(spark, args) if args.target else None
    outlet = Outlet(
        spark, args.output, store, args.interval, keep_history=not args.latest_only
    )
    if not args.jobs:
        await_all(
            start_dashboard(
                messages, outlet, **_build_job_kwargs(spark, args, start_dashboard)
            ).values()
        )
        return
    prepared = {
        STREAM_JOBS[name]: _build_job_kwargs(spark, args, STREAM_JOBS[name])
        for name in args.jobs
    }
    await_all(
        [job(messages, outlet, **arguments) for job, arguments in prepared.items()]
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a folder of Parquet tables, and print the head of its result."""
    job = TABLE_JOBS[args.job]
    stores_tables = len(inspect.signature(job).parameters) > 2
    if args.output and not stores_tables:
        raise UsageError(
            f"{args.job} keeps no tables of its own; use --target to store its result"
        )
    result = (
        job(spark, args.data, args.output) if stores_tables else job(spark, args.data)
    )
    if args.target:
        result = _open_target_store(spark, args).replace(
            f"{args.job}_result" if stores_tables else args.job, result
        )
    result.show(args.rows)


def _list_jobs() -> None:
    for title, jobs in (("run", TABLE_JOBS), ("stream", STREAM_JOBS)):
        print(f"Jobs for '{title}':")
        for name, job in jobs.items():
            print(f"  {name:33}{inspect.getdoc(job).splitlines()[0]}")


def _resolve_source_paths(args: argparse.Namespace) -> dict[str, str]:
    if unknown := set(dict(args.file)) - set(SOURCE_FORMATS):
        raise UsageError(f"unknown datasets: {', '.join(sorted(unknown))}")
    return source_paths(args.source) | {
        dataset: f"{args.source}/{name}" for dataset, name in args.file
    }


def _open_raw_zone(spark: SparkSession, args: argparse.Namespace) -> RawZone:
    return RawZone(
        spark,
        args.raw,
        declared_only=args.declared_only,
        multi_line=not args.single_line,
    )


def _open_target_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    options = dict(args.jdbc_option)
    if args.password_env:
        if args.password_env not in os.environ:
            raise UsageError(f"the environment variable {args.password_env} is not set")
        options["password"] = os.environ[args.password_env]
    columns = defaultdict(dict)
    for name, stored in args.column:
        report, dot, column = name.partition(".")
        if not dot:
            raise UsageError(f"expected REPORT.COLUMN=NAME, got {name!r}")
        columns[report][column] = stored
    return RenamingStore(
        open_store(spark, args.target, options), dict(args.table), columns
    )


def _build_job_kwargs(
    spark: SparkSession, args: argparse.Namespace, job: Callable
) -> dict:
    """What a streaming job takes besides the messages and the outlet."""
    wanted = inspect.signature(job).parameters
    arguments = {}
    if "catalog" in wanted:
        if not args.cleaned:
            raise UsageError("--cleaned is needed, to read the catalog")
        arguments["catalog"] = CleanedZone(spark, args.cleaned).read("movie_catalog")
    if "critic_reviews" in wanted:
        if not args.raw:
            raise UsageError("--raw is needed, to read the landed critic reviews")
        arguments["critic_reviews"] = _open_raw_zone(spark, args).read("critic_reviews")
    if args.lateness:
        if "lateness" not in wanted:
            raise UsageError(f"--lateness does not apply to {job.__name__}")
        arguments["lateness"] = args.lateness
    return arguments


def _show_audit(account: DataFrame) -> None:
    account.show(1_000, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Batch and streaming analytics of movie reviews."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument("--conf", **_key_value_option("NAME=VALUE", "a Spark setting"))
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs for 'run' and 'stream'.")

    def command(
        action: Callable, required: Sequence[str], optional: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in (*required, *optional):
            subparser.add_argument(
                f"--{name}", required=name in required, **OPTIONS[name]
            )
        return subparser

    command(_land, ["source", "raw"], ["file", *_READ_OPTIONS])
    command(_clean, ["raw", "cleaned"], _READ_OPTIONS)
    command(_report, ["cleaned", "target"], _DATABASE_OPTIONS)
    command(
        _refresh,
        ["source", "raw", "cleaned", "target", "run-id"],
        ["stop-after", "file", *_READ_OPTIONS, *_DATABASE_OPTIONS],
    )
    command(_merge, ["dataset", "lines", "cleaned"], [])
    command(
        _daily, ["review-lines", "movie-lines", "cleaned", "target"], _DATABASE_OPTIONS
    )
    command(_fold, ["cleaned", "into"], [])
    command(
        _publish, ["csv", "feed", "output"], ["feed-option", "interval", "single-line"]
    )
    streaming = ["feed-option", "interval", "lateness", "latest-only"]
    stream = command(
        _stream,
        ["feed", "output"],
        [*streaming, "cleaned", "raw", *_READ_OPTIONS, "target", *_DATABASE_OPTIONS],
    )
    stream.add_argument("jobs", nargs="*", metavar="JOB")
    run = command(_run, ["data"], ["output", "rows", "target", *_DATABASE_OPTIONS])
    run.add_argument("job", choices=list(TABLE_JOBS), metavar="JOB")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        _list_jobs()
        return
    try:
        args.action(build_session(args.master, dict(args.conf)), args)
    except (UsageError, UnfinishedDataset, OverlappingPaths) as error:
        parser.error(str(error))
