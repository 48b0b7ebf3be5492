"""Transform job that builds the eight star schema tables from a trips table."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripmart.etl.collisions import (
    find_remapped_members,
    has_collision,
    assign_unique_ids,
)
from tripmart.etl.editions import Edition
from tripmart.etl.star import (
    DATETIME,
    DIMENSIONS,
    FACT_TABLE,
    STAR_TABLES,
    Dimension,
    build_fact,
)
from tripmart.operators.numbering import with_row_number
from tripmart.operators.skew import skewed_lookup_join
from tripmart.schema import TRIPS
from tripmart.session import run_concurrently
from tripmart.sources.locations import Location
from tripmart.sources.tables import (
    read_conformed,
    read_table,
    require_no_path_overlap,
    write_table,
)

log = logging.getLogger(__name__)

# Marks a fact table that links natural keys containing nulls, so later loads use the same setting.
LINKS_NULLS_MARKER = "_LINKS_NULLS"

# Marks a dimension with members whose ids were remapped after a collision.
REMAPPED_IDS_MARKER = "_HAS_DISPLACED"

# Identifies a build of the fact table. A full rebuild from trips invalidates it.
BUILD_MARKER = "_BUILD"


def transform(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    tables: Sequence[str] = STAR_TABLES,
    link_nulls: bool = False,
    on_written: Callable[[str, int], None] | None = None,
) -> dict[str, int]:
    """Run ``write_star`` on the Parquet table of trips at ``input_path``."""
    require_no_path_overlap(
        spark, input_path, *(f"{output_folder}/{table}" for table in tables)
    )
    trips = read_conformed(spark, input_path, TRIPS)
    return write_star(trips, output_folder, tables, link_nulls, on_written)


def write_star(
    trips: DataFrame,
    output_folder: str,
    tables: Sequence[str] = STAR_TABLES,
    link_nulls: bool = False,
    on_written: Callable[[str, int], None] | None = None,
) -> dict[str, int]:
    """Overwrite the star schema tables under ``output_folder`` and return their row counts.

    The tables are independent, so they are written concurrently, each from a column-pruned scan,
    and any subset can be rebuilt on its own. The fact table is written a second time only if
    member ids were remapped. ``on_written`` receives each completed table's name and row count.
    """
    spark = trips.sparkSession
    snapshot = Edition(spark, output_folder)

    def report_written(table: str, row_count: int) -> int:
        log.info("wrote %s: %d rows", table, row_count)
        if on_written:
            on_written(table, row_count)
        return row_count

    def write_fact(remapped_members: Mapping[str, DataFrame]) -> int:
        fact = _sort_partitions_by_time(build_fact(trips, link_nulls, remapped_members))
        row_count = write_table(fact, snapshot.path(FACT_TABLE))
        if link_nulls:
            get_marker_file(snapshot, FACT_TABLE, LINKS_NULLS_MARKER).publish_text("")
        return row_count

    def write(table: str) -> int:
        if table == FACT_TABLE:
            return write_fact({})
        return report_written(
            table, _write_dimension(DIMENSIONS[table], trips, snapshot)
        )

    counts = dict(zip(tables, run_concurrently(spark, write, tables)))
    if FACT_TABLE in counts:
        if remapped_members := _read_remapped_members(snapshot):
            write_fact(remapped_members)
        report_written(FACT_TABLE, counts[FACT_TABLE])
    return counts


def revise_star(star_folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Publish a new snapshot of the same build, replacing the tables given in ``tables``."""
    spark = next(iter(tables.values())).sparkSession
    snapshot = Edition(spark, star_folder)
    staging_path = snapshot.draft()

    def write(table: str) -> None:
        df = (
            _sort_partitions_by_time(tables[table])
            if table == FACT_TABLE
            else tables[table]
        )
        log.info(
            "revised %s: %d rows", table, write_table(df, f"{staging_path}/{table}")
        )
        for name in (LINKS_NULLS_MARKER, REMAPPED_IDS_MARKER, BUILD_MARKER):
            if (marker := get_marker_file(snapshot, table, name)).exists():
                Location(spark, f"{staging_path}/{table}/{name}").publish_text(
                    marker.read_text()
                )

    run_concurrently(spark, write, tables)
    snapshot.publish(staging_path, tables)


def build_fact_for_star(trips: DataFrame, star_folder: str) -> DataFrame:
    """Build fact rows using a stored star schema's null handling and remapped ids.

    The trips' dimension members must already exist in that star schema.
    """
    snapshot = Edition(trips.sparkSession, star_folder)
    link_nulls = get_marker_file(snapshot, FACT_TABLE, LINKS_NULLS_MARKER).exists()
    return _sort_partitions_by_time(
        build_fact(trips, link_nulls, _read_remapped_members(snapshot))
    )


def get_marker_file(snapshot: Edition, table: str, name: str) -> Location:
    """Return the location of a table's marker file. Overwriting the table deletes the marker."""
    return Location(snapshot.root.spark, f"{snapshot.path(table)}/{name}")


def _sort_partitions_by_time(fact: DataFrame) -> DataFrame:
    """Sort each partition by datetime id so date filters can skip most Parquet pages."""
    return fact.sortWithinPartitions(DATETIME.id_column)


def _read_remapped_members(snapshot: Edition) -> dict[str, DataFrame]:
    return {
        table: find_remapped_members(
            dimension, read_table(snapshot.root.spark, snapshot.path(table))
        )
        for table, dimension in DIMENSIONS.items()
        if dimension.fields
        and get_marker_file(snapshot, table, REMAPPED_IDS_MARKER).exists()
    }


def _write_dimension(dimension: Dimension, trips: DataFrame, snapshot: Edition) -> int:
    members = dimension.members(trips)
    path = snapshot.path(dimension.table)
    row_count = write_table(members, path)
    stored_members = read_table(trips.sparkSession, path, members.schema)
    if dimension.fields and has_collision(dimension, stored_members):
        write_table(assign_unique_ids(dimension, members, members.limit(0)), path)
        get_marker_file(snapshot, dimension.table, REMAPPED_IDS_MARKER).publish_text("")
    return row_count


def assign_dense_ids(dimension: Dimension, trips: DataFrame, path: str) -> DataFrame:
    """Assign ids 0, 1, 2, ... to dimension members in key order, for tools that need dense ids.

    Writes the members and their trip counts to ``path`` and returns each ``trip_id`` with its
    member's dense id. Keys containing nulls get no id. Unlike the star schema's surrogate keys,
    these ids change when a new member sorts between existing ones.
    """
    trip_keys = trips.select("trip_id", *dimension.key)
    grouped = trip_keys.where(dimension.has_key()).groupBy(*dimension.key)
    members = with_row_number(
        grouped.agg(count("*").alias("trips")), dimension.key, dimension.id_column
    ).select(dimension.id_column, *dimension.key, "trips")
    log.info("numbered %d members of %s", write_table(members, path), dimension.table)
    stored_members = read_table(trips.sparkSession, path, members.schema)
    joined = skewed_lookup_join(trip_keys, stored_members, dimension.key, "trips")
    return joined.select("trip_id", dimension.id_column)
