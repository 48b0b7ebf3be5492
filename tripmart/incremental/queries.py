"""Run the incremental jobs as backfills, processing a data folder's backlog in batches."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tripmart.etl.extract import EXTRACTED_SCHEMA
from tripmart.etl.queries import materialize_star, derive_database_name
from tripmart.etl.star import FACT_TABLE, read_star_from_folder
from tripmart.etl.transform import transform
from tripmart.etl.wide import WIDE_VIEW
from tripmart.functions.labels import DISPUTE, PAYMENT_TYPES
from tripmart.functions.measures import revenue, trip_count
from tripmart.functions.trips import pickup_date
from tripmart.incremental.archive import archive_trips, shared_rows
from tripmart.incremental.corrections import CorrectableTrips
from tripmart.incremental.daily_kpis import DailyKpiTable
from tripmart.incremental.file_ingest import ingest_new_files
from tripmart.incremental.history import build_version_history
from tripmart.incremental.loads import split_by_time
from tripmart.incremental.star_merge import merge_into_star
from tripmart.mart import Mart
from tripmart.operators.reshape import summarise
from tripmart.plans.kpis import DAILY_VIEW
from tripmart.quality.integrity import require_integrity
from tripmart.sources import datasets
from tripmart.sources.dated import DATE_COLUMN, read_by_date
from tripmart.sources.raw_csv import restore_files
from tripmart.sources.tables import create_small_dataframe
from tripmart.workspace import materialize, new_temp_path

RETENTION_RUN_DATES = (date(2024, 3, 1), date(2024, 4, 1))


def incremental_file_ingest(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Replay and ingest the archived files in ordered batches, then aggregate trips by date."""
    folder = new_temp_path(spark, "ingest")
    landing_folder = f"{folder}/landing"
    table_path = f"{folder}/extracted"
    lines = datasets.read_lines(spark, data_dir)
    for files in split_by_time(datasets.read_files(spark, data_dir), "landed_at", runs):
        restore_files(lines.join(files, "file_id", "left_semi"), landing_folder)
        ingest_new_files(spark, landing_folder, table_path, f"{folder}/checkpoint")
    extracted = read_by_date(spark, table_path, EXTRACTED_SCHEMA)
    return summarise(extracted, DATE_COLUMN, trips=trip_count(), revenue=revenue())


def incremental_star_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge the feed into the trips star schema and report each table's row count change."""
    folder = new_temp_path(spark, "mart")
    rows_before = transform(spark, datasets.table_path(data_dir, "trips"), folder)
    for records in split_by_time(
        datasets.read_feed(spark, data_dir), "arrived_at", batches
    ):
        merge_into_star(records, folder)

    star = read_star_from_folder(spark, folder)
    dimension_counts = require_integrity(star).select(
        "dimension", "members", "linked_refs"
    )
    fact_counts = star(FACT_TABLE).select(lit(FACT_TABLE), count("*"), lit(None))
    counts_after = dimension_counts.union(fact_counts).toDF(
        "table_name", "rows_after", "linked_trips"
    )
    counts_before = create_small_dataframe(
        spark, rows_before.items(), "table_name string, rows_before bigint"
    )
    return counts_before.join(counts_after, "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
        "linked_trips",
    )


def corrections_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Store the trips, upsert the corrections in batches, and return the final table."""
    table = CorrectableTrips(spark, new_temp_path(spark, "corrected"))
    table.store(datasets.read_trips(spark, data_dir))
    for batch in split_by_time(
        datasets.read_corrections(spark, data_dir), "corrected_at", batches
    ):
        table.apply(batch)
    return table.read().drop("corrected_at")


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trip with its validity interval."""
    trips = datasets.read_trips(spark, data_dir)
    return build_version_history(trips, datasets.read_corrections(spark, data_dir))


def daily_kpis_refresh(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build the daily KPI table from the trips, then refresh it with each feed batch."""
    table = DailyKpiTable(spark, new_temp_path(spark, "daily_kpis"))
    table.build(datasets.read_trips(spark, data_dir))
    for records in split_by_time(
        datasets.read_feed(spark, data_dir), "arrived_at", batches
    ):
        table.refresh(records)
    return table.read()


def mart_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart, merge the feed and apply corrections, capturing reports after each stage."""
    folder = materialize_star(spark, data_dir)
    mart = Mart(spark, folder, derive_database_name(folder))
    reports = []
    for stage, changes in {
        "built": {},
        "merged": {"records": datasets.read_feed(spark, data_dir)},
        "corrected": {"corrections": datasets.read_corrections(spark, data_dir)},
    }.items():
        mart.update(**changes)
        reports.append(
            materialize(
                _read_daily_reports(mart).select(lit(stage).alias("stage"), "*")
            )
        )
    return reduce(DataFrame.union, reports)


def _read_daily_reports(mart: Mart) -> DataFrame:
    """Combine current per-date metrics from the wide view, daily KPI view and dashboard dataset."""
    is_dispute = col("payment_type_name") == PAYMENT_TYPES[DISPUTE]
    reports = [
        summarise(
            mart.table(WIDE_VIEW), pickup_date().alias(DATE_COLUMN), trips=trip_count()
        ),
        mart.table(DAILY_VIEW).selectExpr(
            f"metric_date AS {DATE_COLUMN}", "total_revenue", "total_distance"
        ),
        summarise(
            mart.dashboard_dataset(),
            DATE_COLUMN,
            dashboard_trips=F.sum("trips"),
            disputes=F.sum(when(is_dispute, col("trips")).otherwise(0)),
        ),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    return summarise(
        combined, DATE_COLUMN, **{name: F.max(name) for name in combined.columns[1:]}
    )


def star_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive trips older than 90 days and report row counts for the live and archive tables."""
    live_folder = new_temp_path(spark, "mart")
    archive_folder = new_temp_path(spark, "archive")
    rows_before = transform(spark, datasets.table_path(data_dir, "trips"), live_folder)
    for as_of in RETENTION_RUN_DATES:
        archive_trips(spark, live_folder, archive_folder, as_of)
    counts_before = create_small_dataframe(
        spark, rows_before.items(), "table_name string, rows_before bigint"
    )
    counts_after = shared_rows(
        read_star_from_folder(spark, live_folder),
        read_star_from_folder(spark, archive_folder),
    )
    return counts_before.join(counts_after, "table_name")
