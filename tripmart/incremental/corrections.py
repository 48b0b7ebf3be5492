"""A stored trips table that supports upserting corrections, keeping the latest for each trip."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tripmart.operators.dedup import get_latest_records
from tripmart.operators.thinning import key_hash, split_by_keys, exclude_keys
from tripmart.schema import CORRECTION_ORDER, PICKUP, TRIP_CORRECTIONS, TRIPS
from tripmart.sources.dated import count_rows_by_date
from tripmart.sources.tables import append_rows, read_folders
from tripmart.sources.versioned import VersionedTable
from tripmart.workspace import cached

log = logging.getLogger(__name__)

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"

# Each row stores its correction timestamp and id so that stale corrections can be ignored.
STORED_TRIPS_SCHEMA = StructType(
    [
        *TRIPS,
        StructField("row_state", StringType()),
        TRIP_CORRECTIONS["correction_id"],
        TRIP_CORRECTIONS["corrected_at"],
    ]
)

# A change record holds the new row and the trip's previous partition date.
CHANGES_SCHEMA = StructType(
    [*STORED_TRIPS_SCHEMA, StructField("former_date", DateType())]
)


class CorrectableTrips:
    """A merge-on-read trips table: a base table partitioned by pickup date plus a small change log.

    Batches only append to the change log, which is merged with the base table at read time. Call
    ``compact`` to merge it into the base table once it has grown.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, STORED_TRIPS_SCHEMA, ["trip_id"], f"to_date({PICKUP})"
        )

    def store(self, trips: DataFrame) -> None:
        """Overwrite the table with ``trips``, marking every row as unchanged."""
        null_columns = {
            name: lit(None).cast(STORED_TRIPS_SCHEMA[name].dataType)
            for name in CORRECTION_ORDER
        }
        self.table.replace(
            trips.withColumns({"row_state": lit(UNCHANGED), **null_columns})
        )

    def read(self) -> DataFrame:
        """Return each trip's current values, ``row_state`` and correction metadata."""
        return self._overlaid(self.table.read(), self._pending())

    def apply(self, corrections: DataFrame) -> None:
        """Upsert a batch of corrections. If interrupted, apply the batch again.

        A correction is applied only if it is newer than the trip's current version, so batches can
        arrive out of order or be replayed.
        """
        with (
            cached(
                get_latest_records(corrections, "trip_id", CORRECTION_ORDER)
            ) as latest_corrections,
            cached(self._changes(latest_corrections)) as changes,
        ):
            if count := changes.count():
                append_rows(changes, self.table.pending_folder().path)
        log.info("corrected %d trips", count)

    def compact(self) -> None:
        """Atomically merge pending changes into the base table by rewriting affected partitions."""
        pending = self._pending()
        dates = list(
            count_rows_by_date(
                pending, explode(array(self.table.period, "former_date"))
            )
        )
        if dates:
            self.table.replace(self._overlaid(self.table.read(dates), pending), dates)
        log.info("folded corrections into %d pickup dates", len(dates))

    def _pending(self) -> DataFrame:
        folder = self.table.pending_folder()
        return read_folders(
            folder.spark, [folder.path] if folder.exists() else [], CHANGES_SCHEMA
        )

    def _overlaid(self, base: DataFrame, pending: DataFrame) -> DataFrame:
        latest = get_latest_records(
            pending.drop("former_date"), "trip_id", CORRECTION_ORDER
        )
        return exclude_keys(base, "trip_id", pending).unionByName(latest)

    def _changes(self, latest_corrections: DataFrame) -> DataFrame:
        """Build insert and update records from a batch's latest corrections, skipping stale ones."""
        version = struct(*CORRECTION_ORDER)
        all_versions = self.table.read().unionByName(
            self._pending().drop("former_date")
        )
        matched, _ = split_by_keys(
            all_versions, ["trip_id"], latest_corrections.select(key_hash(["trip_id"]))
        )
        existing_versions = matched.select(
            "trip_id",
            col("row_state").alias("former_state"),
            version.alias("former_version"),
            self.table.period.alias("stored_date"),
        )
        current = get_latest_records(existing_versions, "trip_id", ["former_version"])
        joined = latest_corrections.join(current, "trip_id", "left")

        is_new = col("former_state").isNull()
        state = when(is_new | (col("former_state") == INSERTED), INSERTED).otherwise(
            UPDATED
        )
        previous_date = when(is_new, self.table.period).otherwise(col("stored_date"))
        return (
            joined.where(is_new | (version > col("former_version")))
            .withColumns({"row_state": state, "former_date": previous_date})
            .select(CHANGES_SCHEMA.names)
        )
