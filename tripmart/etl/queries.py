"""Entry points for running the ETL jobs on a data directory.

Each job takes a Spark session and the directory, writes its tables to a new path in the shared
workspace, and returns the written data or a summary of it.
"""

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tripmart.etl import (
    audit,
    extract,
    load,
    sql_scripts,
    star,
    transform,
    trip_ids,
    wide,
)
from tripmart.etl.run import EXTRACTED_TABLE, run_etl
from tripmart.functions.decimals import mean
from tripmart.functions.measures import revenue, trip_count
from tripmart.operators.dedup import deduplicate
from tripmart.operators.reshape import summarise
from tripmart.schema import PICKUP, TRIP_COLUMNS, TRIPS
from tripmart.sources import dated, exports, tables
from tripmart.sources.datasets import (
    read_feed,
    read_files,
    read_lines,
    read_trips,
    table_path,
)
from tripmart.sources.raw_csv import restore_files
from tripmart.workspace import new_temp_path

PREVIEW_ROWS = 10

# The dashboard's date ranges, as inclusive (start, end) dates.
DATE_RANGES = {
    "before": (None, date(2023, 12, 24)),
    "holidays": (date(2023, 12, 25), date(2024, 1, 7)),
    "after": (date(2024, 1, 8), None),
    "leap_day": (date(2024, 2, 29), date(2024, 2, 29)),
}


def restore_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines as CSV files and return their folder."""
    folder = new_temp_path(spark, "raw")
    restore_files(read_lines(spark, data_dir), folder)
    return folder


def materialize_star(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = star.STAR_TABLES
) -> str:
    """Write the given star schema tables (all by default) and return the output folder."""
    folder = new_temp_path(spark, "mart")
    transform.transform(spark, table_path(data_dir, "trips"), folder, table_names)
    return folder


def derive_database_name(folder: str) -> str:
    """Derive a database name from a mart's folder, so that separate runs don't share tables."""
    return posixpath.basename(folder)


def build_and_register_star(spark: SparkSession, data_dir: str) -> str:
    """Write and register the star schema, and return its database name."""
    folder = materialize_star(spark, data_dir)
    load.register_tables(spark, folder, derive_database_name(folder))
    return derive_database_name(folder)


def _materialize_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return star.read_star_from_folder(
        spark, materialize_star(spark, data_dir, [table])
    )(table)


def extract_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed, deduplicated trips from the raw CSV files and assign each an id."""
    output_path = new_temp_path(spark, EXTRACTED_TABLE)
    extract.extract(spark, restore_raw_files(spark, data_dir), output_path)
    return extract.read_extracted(spark, output_path)


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed raw lines with their source location and rejection reason."""
    rejects = extract.rejected_lines(read_lines(spark, data_dir))
    quarantine_path = new_temp_path(spark, "rejects")
    tables.write_table(rejects, quarantine_path)
    return tables.read_table(spark, quarantine_path, rejects.schema)


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each landed file by outcome: skipped, rejected, duplicate or new trip."""
    return audit.audit_line_counts(
        read_lines(spark, data_dir), read_files(spark, data_dir)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types to detect drift from the trip schema."""
    return audit.infer_column_types(read_lines(spark, data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning each trip with the number of duplicates removed."""
    return deduplicate(read_feed(spark, data_dir), TRIP_COLUMNS)


def stable_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed record a content-based trip id, so redelivered records get the same id."""
    return trip_ids.assign_stable_trip_ids(read_feed(spark, data_dir))


def transform_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven dimensions and the fact table, and return the fact table."""
    return star.read_star_from_folder(spark, materialize_star(spark, data_dir))(
        star.FACT_TABLE
    )


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datetime dimension: pickup and dropoff times with their calendar attributes."""
    return _materialize_table(spark, data_dir, star.DATETIME.table)


def dim_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the passenger count dimension."""
    return _materialize_table(spark, data_dir, star.PASSENGER_COUNT.table)


def dim_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip distance dimension, with one row per exact distance."""
    return _materialize_table(spark, data_dir, star.TRIP_DISTANCE.table)


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate code dimension: the codes present in the data and their names."""
    return _materialize_table(spark, data_dir, star.RATE_CODE.table)


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment type dimension: the codes present in the data and their names."""
    return _materialize_table(spark, data_dir, star.PAYMENT_TYPE.table)


def dim_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pickup location dimension, with one row per exact coordinate pair."""
    return _materialize_table(spark, data_dir, star.PICKUP_LOCATION.table)


def dim_dropoff_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dropoff location dimension, with one row per exact coordinate pair."""
    return _materialize_table(spark, data_dir, star.DROPOFF_LOCATION.table)


def dense_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pickup locations with consecutive ids and attach the matching id to each trip."""
    path = new_temp_path(spark, star.PICKUP_LOCATION.table)
    return transform.assign_dense_ids(
        star.PICKUP_LOCATION, read_trips(spark, data_dir), path
    )


def crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips and the star schema, crawl the nine tables, and describe every column."""
    root = materialize_star(spark, data_dir)
    tables.write_table(read_trips(spark, data_dir), f"{root}/{EXTRACTED_TABLE}")
    load.crawl(spark, root, derive_database_name(root))
    return load.describe_database(spark, derive_database_name(root))


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL from raw CSV to a registered star schema, then query it for monthly revenue."""
    folder = new_temp_path(spark, "mart")
    run_etl(
        spark, restore_raw_files(spark, data_dir), folder, derive_database_name(folder)
    )
    return wide.revenue_by_month(
        star.read_star_from_catalog(spark, derive_database_name(folder))
    )


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for monthly trip counts and revenue, as a smoke test of a new mart."""
    folder = materialize_star(spark, data_dir, (star.FACT_TABLE, star.DATETIME.table))
    return wide.revenue_by_month(star.read_star_from_folder(spark, folder))


def trips_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized dashboard view: every fact row with all its dimensions resolved."""
    view = wide.publish_wide_view(spark, build_and_register_star(spark, data_dir))
    return view.drop(star.DATETIME.id_column)


def mart_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide view by payment type for each of the dashboard's date ranges."""
    view = wide.publish_wide_view(spark, build_and_register_star(spark, data_dir))
    summaries = [
        summarise(
            wide.filter_view_by_dates(view, *dates),
            lit(name).alias("range_name"),
            "payment_type_name",
            trips=trip_count(),
            revenue=revenue(),
            avg_distance=mean("trip_distance"),
            first_pickup=F.min(PICKUP),
            last_pickup=F.max(PICKUP),
        )
        for name, dates in DATE_RANGES.items()
    ]
    return reduce(DataFrame.union, summaries)


def sql_scripts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the verification, analytics and KPI scripts on the star schema, saving results as CSV."""
    database = build_and_register_star(spark, data_dir)
    wide.publish_detail_view(spark, database)
    return sql_scripts.run_scripts(spark, database, new_temp_path(spark, "results"))


def trip_listing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trip detail listing from the star schema as CSV files and read them back."""
    required_tables = (star.FACT_TABLE, star.DATETIME.table, star.PAYMENT_TYPE.table)
    listing = wide.trip_listing(
        star.read_star_from_folder(
            spark, materialize_star(spark, data_dir, required_tables)
        )
    )
    export_path = new_temp_path(spark, "listing")
    exports.export_csv(listing, export_path)
    return exports.read_export(spark, export_path, listing.schema)


def write_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips partitioned by pickup date and return a summary of each partition."""
    path = new_temp_path(spark, "trips_by_date")
    dated.write_by_date(read_trips(spark, data_dir), path)
    return summarise(
        dated.read_by_date(spark, path, TRIPS),
        dated.DATE_COLUMN,
        trips=trip_count(),
        revenue=revenue(),
        min_trip_id=F.min("trip_id"),
        max_trip_id=F.max("trip_id"),
    )


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary trips to spot-check a load without a full scan."""
    return read_trips(spark, data_dir).limit(PREVIEW_ROWS)
