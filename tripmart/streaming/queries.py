"""Run the streaming jobs as backfills that stop once all available feed data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.measures import revenue, trip_count
from tripmart.operators.outliers import compute_sigma_bounds
from tripmart.operators.reshape import summarise
from tripmart.sources.datasets import read_trips, table_path
from tripmart.sources.dated import DATE_COLUMN
from tripmart.sources.streams import feed_stream
from tripmart.streaming import ingest, monitors
from tripmart.workspace import new_temp_path


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream(spark, table_path(data_dir, "trip_feed"))


def stream_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate trips, then return counts and revenue by pickup date and outcome."""
    folder = new_temp_path(spark, "validated")
    ingest.start_validated_ingest(
        _read_feed_stream(spark, data_dir), folder
    ).awaitTermination()
    trips_df = ingest.read_validated(spark, folder)
    return summarise(
        trips_df, DATE_COLUMN, "outcome", trips=trip_count(), revenue=revenue()
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for amounts more than three standard deviations from the historical mean."""
    folder = new_temp_path(spark, "alerts")
    bounds = compute_sigma_bounds(read_trips(spark, data_dir), "total_amount")
    ingest.start_outlier_alerts(
        _read_feed_stream(spark, data_dir), bounds, folder
    ).awaitTermination()
    return ingest.read_alerts(spark, folder)


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per pickup hour, with one hour of allowed lateness."""
    folder = new_temp_path(spark, "monitor")
    monitors.start_hourly_kpis(
        _read_feed_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitors.hourly_table(spark, folder).read()


def stream_dispute_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispute rate per vendor over sliding 24-hour arrival-time windows."""
    folder = new_temp_path(spark, "monitor")
    monitors.start_dispute_monitor(
        _read_feed_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitors.dispute_table(spark, folder).read()
