"""Retention job that moves expired trips from the live star schema to an archive star schema."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, when

from tripmart.etl.collisions import has_collision
from tripmart.etl.compact import compact_members, expand_members
from tripmart.etl.editions import Edition
from tripmart.etl.star import (
    DATETIME,
    DIMENSIONS,
    FACT_TABLE,
    Dimension,
    Star,
    is_packed_between,
    is_picked_up_between,
    read_star_from_folder,
)
from tripmart.etl.transform import revise_star
from tripmart.etl.trip_ids import IdCollision
from tripmart.incremental.star_merge import ARCHIVED_IDS, get_ledger_path
from tripmart.operators.reshape import summarise
from tripmart.operators.thinning import exclude_keys
from tripmart.session import run_concurrently
from tripmart.sources.locations import Location
from tripmart.sources.tables import (
    append_rows,
    create_if_missing,
    read_table,
    require_no_path_overlap,
)
from tripmart.workspace import materialize

log = logging.getLogger(__name__)

# Bit flags recording where a dimension member's id occurs.
IN_OLD_TRIP, IN_KEPT_TRIP, IN_ARCHIVE = 1, 2, 4


def archive_trips(
    spark: SparkSession,
    star_folder: str,
    archive_folder: str,
    as_of: date,
    days_to_keep: int = 90,
) -> int:
    """Archive trips picked up over ``days_to_keep`` days before ``as_of`` and return their count.

    Trips with a missing timestamp are retained. Ids and values are preserved, and each star schema
    keeps the dimension members its trips reference. The archive is written first, then the trips
    are removed from the live tables in a single new snapshot, so an interruption loses no data and
    a rerun creates no duplicates.
    """
    require_no_path_overlap(spark, star_folder, archive_folder)
    live = read_star_from_folder(spark, star_folder)
    archive = Edition(spark, archive_folder)
    cutoff = as_of - timedelta(days_to_keep + 1)
    fact = _flag_old_trips(live, cutoff)
    expired = fact.where("is_old").drop("is_old")
    expired_count = expired.count()
    if not expired_count and Location(spark, archive.path(FACT_TABLE)).files():
        return 0

    def archive_dimension(table: str) -> DataFrame:
        path = archive.path(table)
        return _archive_members(DIMENSIONS[table], live(table), fact, cutoff, path)

    retained = dict(
        zip(DIMENSIONS, run_concurrently(spark, archive_dimension, DIMENSIONS))
    )
    _upsert_facts(expired, archive)
    append_rows(
        expired.select("trip_id"), get_ledger_path(spark, star_folder, ARCHIVED_IDS)
    )
    if expired_count:
        revise_star(
            star_folder,
            {**retained, FACT_TABLE: fact.where("NOT is_old").drop("is_old")},
        )
    log.info("moved %d trips from %s to %s", expired_count, star_folder, archive_folder)
    return expired_count


def shared_rows(live: Star, archive: Star) -> DataFrame:
    """Return each table's live and archived row counts, and the number of ids present in both."""
    id_columns = {FACT_TABLE: "trip_id"} | {
        table: dim.id_column for table, dim in DIMENSIONS.items()
    }
    counts = None
    for table, key in id_columns.items():
        tagged_ids = live(table).selectExpr(key, "1 AS live", "0 AS archived")
        tagged_ids = tagged_ids.union(archive(table).selectExpr(key, "0", "1"))
        counts_by_id = summarise(
            tagged_ids, key, live=F.sum("live"), archived=F.sum("archived")
        )
        table_counts = counts_by_id.selectExpr(
            f"'{table}' AS table_name",
            "zeroifnull(sum(live)) AS live_rows",
            "zeroifnull(sum(archived)) AS archived_rows",
            "count_if(live > 0 AND archived > 0) AS shared_rows",
        )
        counts = table_counts if counts is None else counts.union(table_counts)
    return counts


def _flag_old_trips(star: Star, cutoff: date) -> DataFrame:
    """Flag fact rows picked up on or before ``cutoff`` as ``is_old``. Only hashed ids need a join."""
    fact = star(FACT_TABLE)
    key = col(DATETIME.id_column)
    is_expired = (key < 0) & DATETIME.has_key() & is_picked_up_between(None, cutoff)
    expired_ids = (
        star(DATETIME.table).where(is_expired).select(key, lit(True).alias("is_old"))
    )
    packed = fact.where(key.isNull() | (key >= 0))
    return (
        packed.withColumn("is_old", is_packed_between(None, cutoff))
        .unionByName(fact.where(key < 0).join(expired_ids, DATETIME.id_column, "left"))
        .fillna(False, "is_old")
    )


def _archive_members(
    dimension: Dimension,
    members: DataFrame,
    fact: DataFrame,
    cutoff: date,
    archive_path: str,
) -> DataFrame:
    """Archive the dimension members referenced by expired trips and return the members to retain.

    A single shuffle of ids determines both sets. Datetime members whose packed id encodes a pickup
    after ``cutoff`` are retained without a lookup.
    """
    spark = members.sparkSession
    key = dimension.id_column
    create_if_missing(spark, archive_path)
    archived = read_table(spark, archive_path, members.schema)
    is_recent = lit(False)
    if dimension is DATETIME:
        is_recent = (
            col(key).isNotNull() & (col(key) >= 0) & ~is_packed_between(None, cutoff)
        )

    usage_flag = when(col("is_old"), IN_OLD_TRIP).otherwise(IN_KEPT_TRIP)
    references = fact.select(key, usage_flag.alias("seen")).union(
        archived.select(key, lit(IN_ARCHIVE))
    )
    flags_by_id = summarise(references.where(~is_recent), key, seen=bit_or("seen"))
    # A sort-merge join leaves each output file sorted by id, which enables data skipping.
    flagged = compact_members(dimension, members.where(~is_recent)).join(
        flags_by_id.hint("merge"), key, "left"
    )
    flagged = materialize(flagged.fillna(0, "seen"))

    def filter_members(condition: str) -> DataFrame:
        return expand_members(dimension, flagged.where(condition)).select(
            members.columns
        )

    has_expired_trip = f"(seen & {IN_OLD_TRIP}) > 0"
    if dimension.fields and has_collision(
        dimension, filter_members(has_expired_trip).union(archived)
    ):
        raise IdCollision(
            f"{archive_path} holds one of the live star's ids for another member"
        )
    append_rows(
        filter_members(f"{has_expired_trip} AND (seen & {IN_ARCHIVE}) = 0"),
        archive_path,
    )
    retained = filter_members(f"NOT {has_expired_trip} OR (seen & {IN_KEPT_TRIP}) > 0")
    return retained.union(members.where(is_recent))


def _upsert_facts(expired: DataFrame, archive: Edition) -> None:
    """Upsert fact rows into the archive by ``trip_id``.

    A trip may already be archived after an interrupted run or a correction, in which case the
    incoming row replaces it.
    """
    spark = expired.sparkSession
    path = archive.path(FACT_TABLE)
    create_if_missing(spark, path)
    archived = read_table(spark, path, expired.schema)
    if archived.join(expired, "trip_id", "left_semi").select("trip_id").isEmpty():
        append_rows(expired, path)
    else:
        upserted = exclude_keys(archived, "trip_id", expired).unionByName(expired)
        revise_star(archive.root.path, {FACT_TABLE: upserted})
