"""Streaming window aggregates that are exact regardless of file arrival order or batching.

A watermark would drop late data, so each monitor keeps its state in a narrow, date-partitioned
ledger of processed records. Each micro-batch appends its new records, then the affected windows are
recomputed from the ledger. Batch processing is idempotent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    hour,
    lit,
    pmod,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.clock import at_hour, day_number
from tripmart.functions.decimals import mean, total
from tripmart.functions.keys import fingerprint
from tripmart.functions.measures import (
    dispute_count,
    dispute_rate,
    mean_fare,
    revenue,
    trip_count,
)
from tripmart.functions.trips import pickup_date
from tripmart.incremental.ledger import append_unseen
from tripmart.operators.reshape import summarise
from tripmart.schema import PICKUP, TRIP_COLUMNS
from tripmart.sources.dated import read_dates
from tripmart.sources.streams import start
from tripmart.sources.versioned import VersionedTable
from tripmart.workspace import cached

# How long after the end of its pickup hour a record can arrive and still be counted.
ALLOWED_LATENESS_HOURS = 1

# Deduplication key: a 256-bit digest of a trip's values, split across these columns.
DIGEST_COLUMNS = tuple(f"digest_{part}" for part in range(4))


@dataclass(frozen=True)
class SlidingWindows:
    """Windows that span ``slots`` slots of ``slot_hours`` hours each and slide by one slot."""

    slot_hours: int
    slots: int = 1

    def slot_of(self, timestamp_column: str) -> Column:
        """Return a ``slot`` column with a wall-clock timestamp's slot index since the epoch."""
        hours = unix_date(to_date(timestamp_column)).cast("long") * 24 + hour(
            timestamp_column
        )
        return floor(hours / self.slot_hours).alias("slot")

    def date_of(self, slot: Column) -> Column:
        """Return the date of a slot."""
        return date_from_unix_date(floor(slot * self.slot_hours / 24).cast("int"))

    def start_of(self, slot: Column) -> Column:
        """Return the start timestamp of a slot."""
        return at_hour(
            self.date_of(slot), pmod(slot * self.slot_hours, lit(24)).cast("int")
        )

    def dates_of(self, slots: set[int]) -> list[date]:
        """Return the distinct dates of ``slots``, skipping any outside Python's date range."""
        days = {slot * self.slot_hours // 24 - day_number(date.min) for slot in slots}
        return [
            date.min + timedelta(day) for day in days if 0 <= day < date.max.toordinal()
        ]


def hourly_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of hourly KPIs."""
    schema = (
        "hour_start timestamp_ntz, trips bigint, revenue double, avg_fare double, tips double, "
        "avg_distance double"
    )
    key = ["hour_start"]
    return VersionedTable(
        spark, f"{folder}/hourly", schema, key, "trunc(hour_start, 'month')"
    )


def start_hourly_kpis(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates trips, revenue, fares, tips and distance by pickup hour.

    Lateness depends only on a record's own timestamps, so no other record can make it late.
    """
    windows = SlidingWindows(slot_hours=1)
    cutoff = at_hour(pickup_date(), hour(PICKUP) + 1 + ALLOWED_LATENESS_HOURS)
    on_time_df = feed.where(
        (col("arrived_at") >= col(PICKUP)) & (col("arrived_at") < cutoff)
    )
    digest = [
        fingerprint(TRIP_COLUMNS, seed).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
    measure_columns = ("total_amount", "tip_amount", "trip_distance")

    def process_batch(batch_df: DataFrame) -> None:
        measures = {
            "trips": trip_count(),
            "revenue": revenue(),
            "avg_fare": mean_fare(),
            "tips": total("tip_amount"),
            "avg_distance": mean("trip_distance"),
        }
        _update_window_aggregates(
            batch_df,
            DIGEST_COLUMNS,
            windows,
            measures,
            hourly_table(batch_df.sparkSession, folder),
        )

    records_df = on_time_df.select(windows.slot_of(PICKUP), *digest, *measure_columns)
    return start(records_df, process_batch, f"{folder}/_checkpoint", interval)


def dispute_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of dispute rates."""
    schema = (
        "period_start timestamp_ntz, vendorid int, records bigint, disputes bigint, "
        "dispute_rate_pct double"
    )
    key = ["period_start", "vendorid"]
    return VersionedTable(
        spark, f"{folder}/disputes", schema, key, "trunc(period_start, 'month')"
    )


def start_dispute_monitor(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track each vendor's dispute rate over 24-hour arrival-time windows sliding by six hours."""
    windows = SlidingWindows(slot_hours=6, slots=4)

    def process_batch(batch_df: DataFrame) -> None:
        measures = {
            "records": count("*"),
            "disputes": dispute_count(),
            "dispute_rate_pct": dispute_rate(),
        }
        table = dispute_table(batch_df.sparkSession, folder)
        _update_window_aggregates(batch_df, ["record_id"], windows, measures, table)

    records_df = feed.select(
        windows.slot_of("arrived_at"), "record_id", "vendorid", "payment_type"
    )
    return start(records_df, process_batch, f"{folder}/_checkpoint", interval)


def _update_window_aggregates(
    batch_df: DataFrame,
    dedup_keys: Sequence[str],
    windows: SlidingWindows,
    measures: Mapping[str, Column],
    table: VersionedTable,
) -> None:
    """Append new records to the ledger and upsert the affected windows, keyed by window start."""
    ledger_path = (table.root / "ledger").path
    slot = col("slot")
    with cached(batch_df):
        # Safe to collect: the slot count is bounded by the time range, not the record count.
        batch_slots = [row.slot for row in batch_df.select(slot).distinct().collect()]
        if not batch_slots:
            return
        append_unseen(
            batch_df,
            ledger_path,
            dedup_keys,
            windows.date_of(slot),
            among=slot.isin(batch_slots),
        )

    start_slots = {
        index - offset for index in batch_slots for offset in range(windows.slots)
    }
    required_slots = {
        index + offset for index in start_slots for offset in range(windows.slots)
    }
    windowed_df = (
        read_dates(
            batch_df.sparkSession,
            ledger_path,
            batch_df.schema,
            windows.dates_of(required_slots),
        )
        .where(slot.isin(required_slots))
        .withColumn(
            "first", explode(array(*(slot - offset for offset in range(windows.slots))))
        )
    )
    start_column, *group_keys = table.key
    updates_df = summarise(windowed_df, "first", *group_keys, **measures).where(
        col("first").isin(start_slots)
    )
    table.upsert(updates_df.withColumn(start_column, windows.start_of(col("first"))))
