"""Append-only tables that store each trip once, despite duplicate or late-arriving records.

Records are deduplicated against the table itself, so there is no separate state to keep in sync.
Duplicates share a pickup date, so only the partitions for the incoming dates are compared.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tripmart.etl.extract import EXTRACTED_SCHEMA
from tripmart.etl.trip_ids import is_trip_id_in_dates, with_trip_ids
from tripmart.functions.clock import is_in_dates
from tripmart.functions.keys import fingerprint
from tripmart.functions.trips import pickup_date
from tripmart.operators.dedup import get_new_records
from tripmart.schema import TRIP_COLUMNS
from tripmart.sources.dated import (
    DATE_COLUMN,
    DateRowCounts,
    repartition_by_date,
    read_dates,
    count_rows_by_date,
)
from tripmart.sources.tables import append_rows

# Maximum number of incoming rows whose hashes are broadcast.
BROADCAST_ROWS = 2_000_000


class AppendResult(NamedTuple):
    """The pickup dates in the incoming batch and the number of new trips appended."""

    dates: list[date | None]
    new_trips: int


def append_new_trips(
    trips: DataFrame, path: str, also_taken: DataFrame | None = None
) -> AppendResult:
    """Append new, deduplicated ``trips`` to the extracted table at ``path``, assigning unused ids.

    ``also_taken`` holds additional ``trip_id`` values to avoid. ``trips`` is read several times.
    """
    incoming = trips.select(*TRIP_COLUMNS)
    row_counts = count_rows_by_date(incoming, pickup_date())
    existing = read_trips_for_dates(trips.sparkSession, path, row_counts.keys())
    new_trips = get_new_records(
        incoming,
        find_duplicate_candidates(existing, incoming, TRIP_COLUMNS, row_counts),
        TRIP_COLUMNS,
    )

    used_ids = existing.select("trip_id")
    if also_taken is not None:
        used_ids = used_ids.union(
            also_taken.select("trip_id").where(is_trip_id_in_dates(row_counts.keys()))
        )
    return AppendResult(
        list(row_counts),
        append_rows(with_trip_ids(new_trips, used_ids), path, [DATE_COLUMN]),
    )


def read_trips_for_dates(
    spark: SparkSession, path: str, dates: Iterable[date | None]
) -> DataFrame:
    """Read the trips for the given pickup dates from the extracted table at ``path``."""
    return read_dates(spark, path, EXTRACTED_SCHEMA, dates)


def append_unseen(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    day: Column | None = None,
    among: Column | str = "true",
) -> int:
    """Append one row per value of ``keys`` not yet in the table, and return the number appended.

    Rows with equal keys must be duplicates, so that they share the partition date ``day`` (the
    pickup date by default). ``among`` optionally filters the existing rows checked for duplicates.
    """
    day = pickup_date() if day is None else day
    row_counts = count_rows_by_date(rows, day)
    existing = read_dates(
        rows.sparkSession, path, rows.schema, row_counts.keys()
    ).where(among)
    new_rows = get_new_records(
        rows, find_duplicate_candidates(existing, rows, keys, row_counts, day), keys
    )
    dated_rows = new_rows.withColumn(DATE_COLUMN, day)
    return append_rows(
        repartition_by_date(dated_rows, DATE_COLUMN, row_counts, keys),
        path,
        [DATE_COLUMN],
    )


def find_duplicate_candidates(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    row_counts: DateRowCounts,
    day: Column | None = None,
) -> DataFrame:
    """Return the ``existing`` rows that an ``incoming`` row may duplicate.

    A few late records can span weeks of history, which must not be shuffled for every small batch.
    The dates with the fewest incoming rows in ``row_counts``, up to the broadcast limit, are
    therefore prefiltered to existing rows with a matching hash. Other dates are returned in full.
    """
    dates = sorted(row_counts, key=row_counts.get)
    cumulative_counts = accumulate(map(row_counts.get, dates))
    sparse_dates = [
        dt for dt, total in zip(dates, cumulative_counts) if total <= BROADCAST_ROWS
    ]
    is_sparse = is_in_dates(
        pickup_date() if day is None else day, sparse_dates
    ).eqNullSafe(True)

    hashes = (
        incoming.where(is_sparse).select(fingerprint(keys).alias("_hash")).distinct()
    )
    joined = existing.join(broadcast(hashes), fingerprint(keys) == col("_hash"), "left")
    return joined.where(col("_hash").isNotNull() | ~is_sparse).drop("_hash")
