"""Merge new trips into a persisted star schema."""

import logging
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripmart.etl.collisions import has_collision, assign_unique_ids
from tripmart.etl.editions import Edition
from tripmart.etl.star import DATETIME, DIMENSIONS, FACT_TABLE, STAR_TABLES, Dimension
from tripmart.etl.transform import (
    BUILD_MARKER,
    REMAPPED_IDS_MARKER,
    build_fact_for_star,
    get_marker_file,
)
from tripmart.etl.trip_ids import is_trip_id_in_dates
from tripmart.functions.clock import is_in_dates
from tripmart.functions.trips import pickup_date
from tripmart.incremental.ledger import append_new_trips, read_trips_for_dates
from tripmart.operators.dedup import get_new_records
from tripmart.schema import TRIPS
from tripmart.session import run_concurrently
from tripmart.sources.tables import (
    append_rows,
    create_if_missing,
    read_table,
    require_complete,
)
from tripmart.workspace import staged

log = logging.getLogger(__name__)

# The fact table loses partially null keys, so merged trips are stored in full for deduplication.
MERGED_TRIPS = "merged_trips"

# The ids of archived trips must not be reused.
ARCHIVED_IDS = "archived_ids"


def merge_into_star(records: DataFrame, star_folder: str) -> dict[str, int]:
    """Append a batch's new trips and dimension members, and return the added row count per table.

    Existing data is never rewritten. The write order makes retries safe: trips first get permanent
    ids, then dimension members are appended, and finally the fact rows that reference them. A rerun
    picks up any trip that has an id but no fact row yet.
    """
    spark = records.sparkSession
    merged_path = get_ledger_path(spark, star_folder, MERGED_TRIPS)
    append_result = append_new_trips(
        records, merged_path, also_taken=read_fact_ids(spark, star_folder)
    )
    return catch_up_star(spark, merged_path, star_folder, append_result.dates)


def catch_up_star(
    spark: SparkSession,
    trips_path: str,
    star_folder: str,
    dates: Collection[date | None],
) -> dict[str, int]:
    """Append the extracted trips for ``dates`` whose ids are missing from the star schema."""
    existing_ids = read_fact_ids(spark, star_folder).where(is_trip_id_in_dates(dates))
    extracted = read_trips_for_dates(spark, trips_path, dates)
    # Compare ids only. Staging gives Spark size statistics, so it can broadcast a small result.
    with staged(
        extracted.select("trip_id").join(existing_ids, "trip_id", "left_anti")
    ) as pending_ids:
        if pending_ids.isEmpty():
            return dict.fromkeys(STAR_TABLES, 0)
        with staged(extracted.join(pending_ids, "trip_id", "left_semi")) as trips:
            rows_added = append_new_members(trips, star_folder, dates)
            fact_path = Edition(spark, star_folder).path(FACT_TABLE)
            rows_added[FACT_TABLE] = append_rows(
                build_fact_for_star(trips, star_folder), fact_path
            )
    log.info("merged into %s: %s", star_folder, rows_added)
    return rows_added


def read_fact_ids(spark: SparkSession, star_folder: str) -> DataFrame:
    """Return the ``trip_id`` of every live or archived fact row."""
    id_schema = StructType([TRIPS["trip_id"]])
    live_ids = read_table(
        spark, Edition(spark, star_folder).path(FACT_TABLE), id_schema
    )
    return live_ids.union(
        read_table(spark, get_ledger_path(spark, star_folder, ARCHIVED_IDS), id_schema)
    )


def get_ledger_path(spark: SparkSession, star_folder: str, name: str) -> str:
    """Return the path of a ledger of changes to this fact table build, creating it if needed.

    A rebuild reassigns trip ids, so each build starts with empty ledgers.
    """
    snapshot = Edition(spark, star_folder)
    require_complete(spark, snapshot.path(FACT_TABLE))
    build_marker = get_marker_file(snapshot, FACT_TABLE, BUILD_MARKER)
    if not build_marker.exists():
        build_marker.publish_text(uuid.uuid4().hex)
    path = f"{star_folder}/_ledgers/{build_marker.read_text()}/{name}"
    create_if_missing(spark, path)
    return path


def append_new_members(
    trips: DataFrame, star_folder: str, dates: Collection[date | None]
) -> dict[str, int]:
    """Append new dimension members from ``trips`` and return the added row count per table.

    ``dates`` are the pickup dates of ``trips``.
    """
    snapshot = Edition(trips.sparkSession, star_folder)

    def append_members(dimension: Dimension) -> int:
        return _append_dimension_members(dimension, trips, dates, snapshot)

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(trips.sparkSession, append_members, DIMENSIONS.values()),
        )
    )


def _append_dimension_members(
    dimension: Dimension,
    trips: DataFrame,
    dates: Collection[date | None],
    snapshot: Edition,
) -> int:
    incoming = dimension.members(trips)
    path = snapshot.path(dimension.table)
    existing = read_table(trips.sparkSession, path, incoming.schema)
    keys = trips.select(dimension.member_id(for_nulls=True), *dimension.key)
    remapped_marker = get_marker_file(snapshot, dimension.table, REMAPPED_IDS_MARKER)
    needs_collision_check = dimension.fields and not remapped_marker.exists()
    if needs_collision_check and has_collision(
        dimension, keys.union(existing.select(keys.columns))
    ):
        remapped_marker.publish_text("")

    hashed_rows_added = 0
    if remapped_marker.exists():
        # After a hash collision, ids no longer reliably match hashed members, so compare by key.
        is_hashed = col(dimension.id_column) < 0
        new_members = get_new_records(
            incoming.where(is_hashed), existing.where(is_hashed), dimension.key
        )
        hashed_rows_added = append_rows(
            assign_unique_ids(dimension, new_members, existing), path
        )
        incoming = incoming.where(~is_hashed)

    if dimension is DATETIME:
        existing = existing.where(is_in_dates(pickup_date(), dates))
    elif dimension.grows_with_trips:
        # Spark can broadcast a small batch for this join, which avoids shuffling the existing rows.
        existing = existing.join(incoming, dimension.id_column, "left_semi")
    return hashed_rows_added + append_rows(
        incoming.join(existing, dimension.id_column, "left_anti"), path
    )
