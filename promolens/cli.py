"""The command line. A command exits with 1 when an error-level check fails, and with 2 when input is unusable."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.times import resolve_as_of
from promolens.jobs import discover_jobs
from promolens.operators.changes import classify_change
from promolens.operators.checks import DataQualityError
from promolens.plans.model import open_model, open_warehouse
from promolens.quality.feed_checks import require_fresh
from promolens.reports.pack import build_campaign_reports, write_reports
from promolens.session import build_session, summary_frame
from promolens.settings import MAIN_CAMPAIGN
from promolens.sources.catalog import load_feeds, open_source
from promolens.sources.csv_files import HeaderError
from promolens.sources.feeds import DELIVERIES, FeedFolder
from promolens.sources.store import NotPublishedError, TableStore
from promolens.streaming import engagement, monitor, tables
from promolens.streaming.arrivals import read_feed_stream
from promolens.warehouse.build import (
    RELATIONS,
    BuildReport,
    build_warehouse,
    resume_build,
)
from promolens.warehouse.control_totals import feed_totals
from promolens.warehouse.data_tests import (
    TEST_RESULT_SCHEMA,
    DEFAULT_SUITE,
    DataTest,
    DeclarationError,
    Grade,
    parse_data_tests,
    evaluate_tests,
    require_passing,
    format_status_summary,
    override_severities,
)
from promolens.warehouse.delivery import apply_delivery
from promolens.warehouse.names import DATABASE_NOTE, DEFAULT_DATABASE, publish_views

log = logging.getLogger(__name__)

# The most rows that a command prints. Whatever it stores is always complete.
_PREVIEW_ROWS = 50

_EVENTS = "raw_campaign_events"
_TRANSACTIONS = "raw_transactions"

# Per stream: the function that starts it and the feeds that it reads.
_STREAMS = {
    "fact_transaction": (tables.maintain_transaction_fact, [_TRANSACTIONS]),
    "conversion_mart": (tables.maintain_conversion_mart, [_EVENTS, _TRANSACTIONS]),
    "quality_monitor": (monitor.monitor_transactions, [_TRANSACTIONS]),
    "hourly_engagement": (engagement.maintain_hourly_counts, [_EVENTS]),
    "engagement_sessions": (engagement.maintain_sessions, [_EVENTS]),
    "click_to_purchase": (engagement.append_click_purchases, [_EVENTS, _TRANSACTIONS]),
}


def _show(rows: DataFrame) -> None:
    rows.show(_PREVIEW_ROWS, truncate=70)


def _configure_tests(
    options: argparse.Namespace, suite: Sequence[DataTest] = DEFAULT_SUITE
) -> list[DataTest]:
    return override_severities(
        dict(choice.partition("=")[::2] for choice in options.severity), suite
    )


def _finish_build(spark: SparkSession, report: BuildReport) -> None:
    _show(report.to_frame(spark))
    print(report.totals)
    if report.failed:
        raise DataQualityError(
            "An error-level test failed; dependent tables keep their previous contents"
        )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and test the warehouse from the seven feeds."""
    if options.require_fresh:
        require_fresh(open_source(spark, options.input), options.as_of)
    store = TableStore(spark, options.warehouse)
    report = build_warehouse(
        store,
        options.input,
        options.as_of,
        _configure_tests(options),
        options.select,
        options.database,
    )
    _finish_build(spark, report)


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Finish a build that stopped midway."""
    _finish_build(spark, resume_build(TableStore(spark, options.warehouse)))


def _test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Test a built warehouse without rebuilding it."""
    tests = _configure_tests(
        options,
        (
            parse_data_tests(Path(options.tests).read_text(encoding="utf-8"))
            if options.tests
            else DEFAULT_SUITE
        ),
    )
    model = open_warehouse(TableStore(spark, options.warehouse))
    grades = evaluate_tests(model, tests)
    _show(summary_frame(spark, grades, TEST_RESULT_SCHEMA))
    print(format_status_summary(result.status for result in grades))
    if options.violations:
        for test, result in zip(tests, grades, strict=True):
            if result.violations:
                test.violations(model).write.parquet(
                    f"{options.violations}/{test.name}"
                )
    require_passing(grades)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Produce the five standard reports of a campaign."""
    reports = build_campaign_reports(
        TableStore(spark, options.warehouse), options.campaign
    )
    if options.output:
        reports = write_reports(reports, TableStore(spark, options.output))
    for name, report in reports.items():
        print(name)
        _show(report)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the seven feeds into catalog tables and print control totals."""
    files = FeedFolder(spark, options.input, options.mixed_headers)
    _show(
        feed_totals(
            load_feeds(files, TableStore(spark, options.output), options.database)
        )
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a follow-up delivery to a built warehouse."""
    delivery = FeedFolder(spark, options.delivery)
    parts = [delivery.read(feed) if feed in delivery else None for feed in DELIVERIES]
    changes = apply_delivery(
        TableStore(spark, options.warehouse), *parts, as_of=options.as_of
    )
    _show(changes.groupBy(classify_change().alias("mart_rows")).count())


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from arriving files."""
    start, feeds = _STREAMS[options.name]
    if "model" not in inspect.signature(start).parameters:
        context = options.as_of
    elif options.data:
        context = open_model(spark, options.data)
        context.as_of = resolve_as_of(options.as_of)
    else:
        raise SystemExit(
            f"{options.name} needs --data for the feeds that are not streamed"
        )
    streams = [
        read_feed_stream(spark, f"{options.inbox}/{feed}", feed, options.format)
        for feed in feeds
    ]
    start(
        *streams, context, TableStore(spark, options.output), options.every
    ).awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the jobs that 'jobs' lists."""
    job = discover_jobs()[options.job]
    given = {
        name: vars(options)[name]
        for name in ("campaign_id", "as_of", "cutoff", "seed", "output", "tests")
    }
    arguments = {name: value for name, value in given.items() if value is not None}
    if unknown := arguments.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unknown))}")
    result = job(spark, options.data, **arguments)
    if options.export:
        result.write.parquet(options.export)
    else:
        _show(result)
    if tuple(result.columns) == Grade._fields:
        require_passing(result.collect())


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a built warehouse by name in another catalog or database, where later merges keep it current."""
    store = TableStore(spark, options.warehouse)
    open_warehouse(store)
    with store.release() as release:
        release.notes[DATABASE_NOTE] = options.database
    publish_views(store, options.database)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that no current table uses any more."""
    for folder in TableStore(spark, options.warehouse).superseded_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="promolens", description="Measure campaigns against card transactions."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that 'run' accepts.")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for location in locations:
            added.add_argument(f"--{location}", required=True, metavar="PATH")
        return added

    clock = {"type": datetime.fromisoformat, "metavar": "TIME"}
    severity = {
        "action": "append",
        "default": [],
        "metavar": "TEST=LEVEL",
        "help": "set a test to warn or error",
    }
    database = {
        "default": DEFAULT_DATABASE,
        "help": "where in the catalog to publish the relations",
    }
    declarations = {
        "metavar": "FILE",
        "help": "a TOML file that declares the tests to run",
    }

    build = command(_build, "input", "warehouse")
    build.add_argument(
        "--as-of", **clock, default=datetime.now(), help="the run clock (default: now)"
    )
    build.add_argument("--severity", **severity)
    build.add_argument(
        "--select", nargs="+", default=RELATIONS, choices=RELATIONS, metavar="RELATION"
    )
    build.add_argument(
        "--require-fresh",
        action="store_true",
        help="publish nothing if a feed is stale",
    )
    build.add_argument("--database", **database)

    command(_resume, "warehouse")

    test = command(_test, "warehouse")
    test.add_argument("--tests", **declarations)
    test.add_argument("--severity", **severity)
    test.add_argument(
        "--violations",
        metavar="PATH",
        help="a new folder for the violating rows of each test",
    )

    report = command(_report, "warehouse")
    report.add_argument("--campaign", default=MAIN_CAMPAIGN)
    report.add_argument("--output", metavar="PATH", help="where to store the reports")

    load = command(_load, "input", "output")
    load.add_argument("--database", default="raw")
    load.add_argument(
        "--mixed-headers",
        action="store_true",
        help="the files of a feed may differ in their columns",
    )

    merge = command(_merge, "warehouse", "delivery")
    merge.add_argument(
        "--as-of",
        **clock,
        help="move the warehouse's clock to this time (default: now)",
    )

    stream = command(_stream, "inbox", "output")
    stream.add_argument("name", choices=_STREAMS)
    timing = stream.add_mutually_exclusive_group()
    timing.add_argument(
        "--as-of", **clock, help="the clock of a single pass (default: now)"
    )
    timing.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', and follow the present",
    )
    stream.add_argument(
        "--data", metavar="PATH", help="the feeds that are not streamed"
    )
    stream.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    run = command(_run, "data")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--campaign", dest="campaign_id")
    run.add_argument("--as-of", **clock)
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        metavar="DAY",
        help="a model learns from earlier days",
    )
    run.add_argument("--tests", **declarations)
    run.add_argument("--seed", type=int)
    run.add_argument("--output", metavar="PATH", help="where the job keeps its tables")
    run.add_argument(
        "--export",
        metavar="PATH",
        help="a new folder for the whole result, instead of a preview",
    )

    command(_publish, "warehouse").add_argument("--database", **database)
    command(_superseded, "warehouse")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("promolens").setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    except (
        DeclarationError,
        FileNotFoundError,
        HeaderError,
        NotPublishedError,
    ) as error:
        log.error("%s", error)
        return 2
    return 0
