"""CLI with one subcommand per job. Exits with code 1 when a job reports a failure."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmart import schema
from tripmart.etl import load, sql_scripts, wide
from tripmart.etl.editions import Edition
from tripmart.etl.extract import extract
from tripmart.etl.run import StageFailed, run_etl
from tripmart.etl.star import Star, filter_star_by_dates, read_star_from_folder
from tripmart.etl.transform import transform
from tripmart.incremental.corrections import CorrectableTrips
from tripmart.incremental.daily_kpis import DailyKpiTable
from tripmart.incremental.file_ingest import ingest_new_files
from tripmart.incremental.star_merge import merge_into_star
from tripmart.mart import Mart
from tripmart.operators.outliers import compute_sigma_bounds
from tripmart.plans import dashboard
from tripmart.quality.integrity import require_integrity
from tripmart.quality.quarantine import quarantine
from tripmart.quality.report import QualityFailure, assess_quality
from tripmart.queries import discover_queries
from tripmart.session import build_session
from tripmart.sources import tables
from tripmart.sources.dated import write_by_date
from tripmart.sources.exports import export_csv
from tripmart.sources.streams import feed_stream
from tripmart.sources.versioned import expired_paths
from tripmart.streaming import ingest, monitors

log = logging.getLogger("tripmart")

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "validated": ingest.start_validated_ingest,
    "hourly": monitors.start_hourly_kpis,
    "disputes": monitors.start_dispute_monitor,
}

Job = Callable[[SparkSession, Namespace], None]

# Maps each command name to its job and arguments (argument name -> add_argument kwargs).
COMMANDS: dict[str, tuple[Job, dict[str, dict]]] = {}

PATH_ARG = {"type": lambda path: path.removesuffix("/")}
DATABASE_ARG = {
    "default": "tripmart",
    "help": "the catalog database, by default %(default)s",
}
BY_HEADER_ARG = {
    "action": "store_true",
    "help": "find each file's columns by their names",
}
LENIENT_ARG = {
    "action": "store_true",
    "help": "read by header, and take any spelling that Spark can",
}
START_FROM_ARG = {"metavar": "TRIPS", "help": "first build the table from these trips"}
INTERVAL_ARG = {"help": "keep running, with a batch every '1 minute', say"}
DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


class PartialFailure(RuntimeError):
    """Raised when a job runs to completion but some of its tables or statements failed."""


# Expected job failures, logged as an error message without a stack trace.
REPORTED_FAILURES = (
    StageFailed,
    QualityFailure,
    PartialFailure,
    tables.IncompleteTable,
    tables.UnsafeOutput,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        options.job(spark, options)
    except REPORTED_FAILURES as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="A taxi-trip data mart on Spark."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for argument, kwargs in arguments.items():
            subparser.add_argument(argument, **kwargs)
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name:28} {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return parser


def command(name: str, *positional: str, **options: dict) -> Callable[[Job], Job]:
    """Register a job as a subcommand, using its docstring as the help text.

    A keyword argument ``a_b`` defines the option ``--a-b``.
    """
    flags = {
        f"--{option.replace('_', '-')}": kwargs for option, kwargs in options.items()
    }

    def register(job: Job) -> Job:
        COMMANDS[name] = job, dict.fromkeys(positional, PATH_ARG) | flags
        return job

    return register


@command(
    "run",
    "raw",
    "mart",
    database=DATABASE_ARG,
    by_header=BY_HEADER_ARG,
    lenient=LENIENT_ARG,
    keep_rejects={"action": "store_true", "help": "keep the lines that can't be read"},
    gated={
        "action": "store_true",
        "help": "publish the new star only if its quality passes",
    },
)
def _run(spark: SparkSession, options: Namespace) -> None:
    """Run the full ETL pipeline, or resume an interrupted run."""
    flags = ("by_header", "lenient", "keep_rejects", "gated")
    etl_options = {flag: getattr(options, flag) for flag in flags}
    run_etl(spark, options.raw, options.mart, options.database, **etl_options)


@command(
    "extract",
    "raw",
    "trips",
    rejects={"help": "a folder for the lines that can't be read"},
    by_header=BY_HEADER_ARG,
    lenient=LENIENT_ARG,
)
def _extract(spark: SparkSession, options: Namespace) -> None:
    """Parse raw CSV files into a typed, deduplicated trip table."""
    extract(
        spark,
        options.raw,
        options.trips,
        options.rejects,
        options.by_header,
        options.lenient,
    )


@command(
    "transform",
    "trips",
    "mart",
    link_nulls={
        "action": "store_true",
        "help": "also link trips whose keys have nulls",
    },
)
def _transform(spark: SparkSession, options: Namespace) -> None:
    """Build a star schema from a trip table."""
    transform(spark, options.trips, options.mart, link_nulls=options.link_nulls)


@command("load", "mart", database=DATABASE_ARG)
def _load(spark: SparkSession, options: Namespace) -> None:
    """Register the eight star schema tables in the catalog."""
    _show_outcomes(load.load(spark, options.mart, options.database))


@command("crawl", "root", database=DATABASE_ARG)
def _crawl(spark: SparkSession, options: Namespace) -> None:
    """Discover, register and describe the tables under a directory."""
    load.crawl(spark, options.root, options.database)
    _show(load.describe_database(spark, options.database))


@command("publish", "mart", database=DATABASE_ARG)
def _publish(spark: SparkSession, options: Namespace) -> None:
    """Register the star schema and refresh its views and dashboard dataset."""
    Mart(spark, options.mart, options.database).publish()


@command(
    "update",
    "mart",
    database=DATABASE_ARG,
    records={"help": "new trip records to merge"},
    corrections={"help": "restatements to apply"},
)
def _update(spark: SparkSession, options: Namespace) -> None:
    """Run the daily update: merge new trips, apply corrections and publish the star schema."""
    records = _read_records(spark, options.records) if options.records else None
    corrections = (
        _read_corrections(spark, options.corrections) if options.corrections else None
    )
    Mart(spark, options.mart, options.database).update(records, corrections)


@command(
    "archive",
    "mart",
    "archive",
    database=DATABASE_ARG,
    as_of=DATE | {"help": "by default today"},
    keep_days={"type": int, "default": 90, "help": "by default %(default)s"},
)
def _archive(spark: SparkSession, options: Namespace) -> None:
    """Move trips past the retention period to an archive star schema and publish the rest."""
    mart = Mart(spark, options.mart, options.database)
    mart.archive(options.archive, options.as_of or date.today(), options.keep_days)


@command(
    "sql",
    "mart",
    "results",
    database=DATABASE_ARG,
    script={
        "action": "append",
        "type": Path,
        "help": "run this instead of the bundled scripts",
    },
)
def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL scripts against the star schema and its views, saving each result as CSV."""
    scripts = {
        path.stem: path.read_text(encoding="utf-8") for path in options.script or ()
    }
    _register_with_views(spark, options.mart, options.database)
    _show_outcomes(
        sql_scripts.run_scripts(
            spark, options.database, options.results, scripts or None
        )
    )


@command("quality", "mart", "reports", first_date=DATE, last_date=DATE)
def _quality(spark: SparkSession, options: Namespace) -> None:
    """Score the mart's data quality and save a JSON report; fail if the overall grade is FAIL."""
    report = assess_quality(
        spark, _read_star_for_dates(spark, options), options.reports, strict=False
    )
    _show(report.to_frame(spark))
    report.raise_on_failure()


@command("listing", "mart", "export", first_date=DATE, last_date=DATE)
def _listing(spark: SparkSession, options: Namespace) -> None:
    """Export the mart's trips with pickup hour, payment name and amount as CSV."""
    listing_df = wide.trip_listing(_read_star_for_dates(spark, options))
    log.info("exported %d trips", export_csv(listing_df, options.export))


@command("integrity", "mart")
def _integrity(spark: SparkSession, options: Namespace) -> None:
    """Fail if the star schema has orphaned foreign keys or duplicate ids."""
    _show(require_integrity(read_star_from_folder(spark, options.mart)))


@command("screen", "trips", "accepted", "quarantine")
def _screen(spark: SparkSession, options: Namespace) -> None:
    """Validate trips and split them into accepted and quarantine tables."""
    tables.require_no_path_overlap(
        spark, options.trips, options.accepted, options.quarantine
    )
    quarantine(_read_trips(spark, options.trips), options.accepted, options.quarantine)


@command("by-date", "trips", "table")
def _by_date(spark: SparkSession, options: Namespace) -> None:
    """Copy trips to a table partitioned by pickup date, compacting small files."""
    tables.require_no_path_overlap(spark, options.trips, options.table)
    log.info(
        "stored %d trips",
        write_by_date(_read_trips(spark, options.trips), options.table),
    )


@command("dashboard", "trips", "dataset")
def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Refresh the stored dashboard dataset."""
    tables.require_no_path_overlap(spark, options.trips, options.dataset)
    dashboard.refresh(_read_trips(spark, options.trips), options.dataset)


@command(
    "charts",
    "dataset",
    first_date=DATE,
    last_date=DATE,
    payment_names={"nargs": "+", "metavar": "NAME"},
    rate_names={"nargs": "+", "metavar": "NAME"},
    min_passengers={"type": int, "metavar": "N"},
    max_passengers={"type": int, "metavar": "N"},
)
def _charts(spark: SparkSession, options: Namespace) -> None:
    """Show the cards and charts from the stored dashboard dataset, with optional filters."""
    filters = {
        field.name: getattr(options, field.name) for field in fields(dashboard.Filters)
    }
    dashboard_df = tables.read_table(spark, options.dataset)
    _show(
        dashboard.charts(dashboard_df, dashboard.Filters(**filters)).orderBy(
            "chart", "label"
        )
    )


@command(
    "ingest",
    "landing",
    "trips",
    "checkpoint",
    mart={"help": "add them to this star too"},
    by_header=BY_HEADER_ARG,
    lenient=LENIENT_ARG,
)
def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Incrementally append new trips from landed CSV files to an extracted table."""
    paths = options.landing, options.trips, options.checkpoint, options.mart
    ingest_new_files(spark, *paths, options.by_header, options.lenient)


@command("merge", "records", "mart")
def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of trip records into the star schema."""
    merge_into_star(_read_records(spark, options.records), options.mart)


@command(
    "correct",
    "corrections",
    "table",
    start_from=START_FROM_ARG,
    compact={
        "action": "store_true",
        "help": "then fold all corrections into the stored dates",
    },
    mart={"help": "apply them to this star too, and publish it"},
    database=DATABASE_ARG,
)
def _correct(spark: SparkSession, options: Namespace) -> None:
    """Apply a batch of corrections to a correctable trip table."""
    table = CorrectableTrips(spark, options.table)
    if options.start_from:
        table.store(_read_trips(spark, options.start_from))
    corrections = _read_corrections(spark, options.corrections)
    table.apply(corrections)
    if options.compact:
        table.compact()
    if options.mart:
        Mart(spark, options.mart, options.database).update(corrections=corrections)


@command("daily-kpis", "records", "table", start_from=START_FROM_ARG)
def _daily_kpis(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the daily KPI table with a batch of trip records."""
    table = DailyKpiTable(spark, options.table)
    if options.start_from:
        table.build(_read_trips(spark, options.start_from))
    table.refresh(_read_records(spark, options.records))
    _show(table.read().orderBy("metric_date", ascending=False))


@command("expired", "table")
def _expired(spark: SparkSession, options: Namespace) -> None:
    """List the expired paths of a mart or versioned table without deleting them."""
    snapshot = Edition(spark, options.table)
    for path in (
        snapshot.expired_paths()
        if snapshot.number
        else expired_paths(spark, options.table)
    ):
        print(path)


@command(
    "stream",
    "feed",
    "folder",
    kind={"choices": STREAMS, "default": "validated"},
    interval=INTERVAL_ARG,
)
def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run validated ingestion or a streaming monitor on the meter feed."""
    feed = feed_stream(spark, options.feed)
    STREAMS[options.kind](feed, options.folder, options.interval).awaitTermination()


@command("alerts", "trips", "feed", "folder", interval=INTERVAL_ARG)
def _alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert on feed records whose total amounts are outliers relative to historical trips."""
    bounds = compute_sigma_bounds(_read_trips(spark, options.trips), "total_amount")
    feed = feed_stream(spark, options.feed)
    ingest.start_outlier_alerts(
        feed, bounds, options.folder, options.interval
    ).awaitTermination()


@command(
    "query",
    "name",
    "data_dir",
    csv={"metavar": "FOLDER", "help": "export all rows instead of showing some"},
)
def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a data directory, and show or export its result."""
    query = discover_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query {options.name}; 'tripmart query --help' lists them"
        )
    if options.csv:
        tables.require_no_path_overlap(spark, options.data_dir, options.csv)
        log.info(
            "exported %d rows", export_csv(query(spark, options.data_dir), options.csv)
        )
    else:
        _show(query(spark, options.data_dir))


def _register_with_views(spark: SparkSession, mart_path: str, database: str) -> None:
    load.register_tables(spark, mart_path, database)
    wide.publish_wide_view(spark, database)
    wide.publish_detail_view(spark, database)


def _read_star_for_dates(spark: SparkSession, options: Namespace) -> Star:
    star = read_star_from_folder(spark, options.mart)
    if options.first_date or options.last_date:
        return filter_star_by_dates(star, options.first_date, options.last_date)
    return star


def _read_trips(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_conformed(spark, path, schema.TRIPS)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_conformed(spark, path, schema.TRIP_RECORD)


def _read_corrections(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_conformed(spark, path, schema.TRIP_CORRECTIONS)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_outcomes(outcomes_df: DataFrame) -> None:
    _show(outcomes_df)
    if failed_count := outcomes_df.where("status = 'failed'").count():
        raise PartialFailure(f"{failed_count} of {outcomes_df.count()} failed")
