"""Streaming ingestion of validated trips and outlier alerts.

A duplicate may arrive weeks after the original, so no watermark could bound deduplication state.
These streams are stateless and deduplicate each micro-batch against the target table instead.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.incremental.ledger import append_new_trips, append_unseen
from tripmart.operators.outliers import OutlierBounds
from tripmart.quality import quarantine
from tripmart.schema import PICKUP, TRIP_COLUMNS, TRIP_FEED, TRIP_RECORD
from tripmart.sources.dated import read_by_date
from tripmart.sources.streams import start
from tripmart.sources.tables import create_if_missing, read_table
from tripmart.workspace import cached

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

ALERT_DETAILS = ("record_id", "arrived_at", PICKUP, "trip_distance", "total_amount")
ALERTS = StructType(
    [
        *(TRIP_FEED[name] for name in ALERT_DETAILS),
        StructField("outlier_type", StringType()),
    ]
)


def start_validated_ingest(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that validates and deduplicates trips.

    Valid trips go to ``accepted`` with an ID, and invalid trips to ``quarantined`` with the failure
    reasons. The accepted table uses the extract format, so the transform job and reports can read it.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.select(*TRIP_COLUMNS)) as trips_df:
            valid_df, invalid_df = quarantine.split(trips_df)
            accepted_count = append_new_trips(
                valid_df, f"{folder}/{ACCEPTED}"
            ).new_trips
            quarantined_count = append_unseen(
                invalid_df, f"{folder}/{QUARANTINED}", TRIP_COLUMNS
            )
        log.info(
            "%d new trips accepted, %d quarantined", accepted_count, quarantined_count
        )

    for table in (ACCEPTED, QUARANTINED):
        create_if_missing(feed.sparkSession, f"{folder}/{table}")
    return start(feed, process_batch, f"{folder}/_checkpoint", interval)


def read_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Read all accepted and quarantined trips, with ``pickup_date`` and ``outcome`` columns."""

    def read_by_outcome(outcome: str) -> DataFrame:
        trips_df = read_by_date(spark, f"{folder}/{outcome}", TRIP_RECORD)
        return trips_df.withColumn("outcome", lit(outcome))

    return read_by_outcome(ACCEPTED).union(read_by_outcome(QUARANTINED))


def start_outlier_alerts(
    feed: DataFrame, bounds: OutlierBounds, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that writes one alert per record whose total amount is outside ``bounds``."""

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as alerts_df:
            new_alert_count = append_unseen(
                alerts_df, f"{folder}/alerts", ["record_id"]
            )
        log.info("%d new outlier alerts", new_alert_count)

    create_if_missing(feed.sparkSession, f"{folder}/alerts")
    outliers_df = bounds.outliers(feed.select(*ALERT_DETAILS), "total_amount")
    return start(outliers_df, process_batch, f"{folder}/_checkpoint", interval)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outlier alerts written so far."""
    return read_table(spark, f"{folder}/alerts", ALERTS)
