"""Entry points for running the data quality jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.etl.queries import materialize_star, build_and_register_star
from tripmart.etl.star import DATETIME, FACT_TABLE, TRIP_DISTANCE, read_star_from_folder
from tripmart.etl.wide import join_trip_dimensions
from tripmart.quality import (
    deliveries,
    drift,
    integrity,
    profiles,
    quarantine,
    report,
    rules,
)
from tripmart.sources.datasets import read_feed, read_lines, read_trips
from tripmart.workspace import new_temp_path


def quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Grade the star schema on completeness, uniqueness and ranges, and save a JSON report.

    An overall FAIL appears in the last row and in the log; with ``strict`` it also raises.
    """
    star_dir = materialize_star(
        spark, data_dir, (FACT_TABLE, DATETIME.table, TRIP_DISTANCE.table)
    )
    star = read_star_from_folder(spark, star_dir)
    report_dir = new_temp_path(spark, "quality")
    return report.assess_quality(spark, star, report_dir, strict=strict).to_frame(spark)


def quality_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored star schema's referential integrity; fail on orphaned or duplicate keys."""
    return integrity.require_integrity(
        read_star_from_folder(spark, materialize_star(spark, data_dir))
    )


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid trips separately; return the invalid ones with their violations."""
    output_dir = new_temp_path(spark, "screened")
    trips = read_trips(spark, data_dir)
    return quarantine.quarantine(
        trips, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of all trips: totals, means and min/max values."""
    return profiles.profile(read_trips(spark, data_dir))


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per trip column and across all columns."""
    return profiles.completeness(read_trips(spark, data_dir))


def quality_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with an out-of-range revenue, fare or distance."""
    return profiles.rule_violations(read_trips(spark, data_dir))


def quality_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's raw values that are empty, valid or invalid for its data type."""
    return profiles.type_violations(read_lines(spark, data_dir))


def quality_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides recorded under multiple trip ids, as exact or conflicting duplicates."""
    return profiles.find_duplicate_rides(read_trips(spark, data_dir))


def quality_feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each vendor's daily delivery, to catch a bad day that an overall score would hide."""
    return deliveries.grade_deliveries(read_feed(spark, data_dir))


def quality_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily delivery's distance, duration and amount drift from historical trips."""
    return drift.delivery_drift(read_trips(spark, data_dir), read_feed(spark, data_dir))


def quality_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistent trips: mismatched totals, impossible times and unknown codes."""
    return profiles.rule_violations(
        read_trips(spark, data_dir), rules.CONSISTENCY_RULES
    )


def quality_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's date ranges without trips, and its outlier dates."""
    return deliveries.find_calendar_gaps(read_trips(spark, data_dir))


def quality_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from trip to record arrival per vendor, with exact percentiles."""
    return deliveries.lateness_by_vendor(read_feed(spark, data_dir))


def quality_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source trips with the star schema, counting preserved, lost and changed values."""
    joined_df = join_trip_dimensions(spark, build_and_register_star(spark, data_dir))
    return integrity.reconcile(read_trips(spark, data_dir), joined_df)
