"""Trip id generation: sequence-based ids that are unique at any scale, and content-hash ids."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tripmart.functions.keys import fingerprint
from tripmart.functions.trips import pickup_date
from tripmart.operators.skew import skewed_lookup_join
from tripmart.schema import TRIP_COLUMNS
from tripmart.sources.dated import DATE_COLUMN
from tripmart.workspace import materialize

# A sequence-based id packs a day ordinal (0 for a null pickup), a hash bucket within the day, and a
# sequence number within the bucket. Day and bucket form its prefix. Each day has two trillion ids.
BUCKET_BITS = 16
SEQUENCE_BITS = 25
DAY_SHIFT = BUCKET_BITS + SEQUENCE_BITS
FIRST_DAY = "0001-01-01"


class IdCollision(RuntimeError):
    """Raised when two distinct records would be assigned the same id."""


def with_trip_ids(trips: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Add ``pickup_date`` and a ``trip_id`` not present in ``taken`` to deduplicated trips.

    Each day's trips are hashed into buckets that are numbered independently. Unlike plain hashes,
    the ids cannot collide. They depend on the set of trips but not on row order. The result is
    range-partitioned by date, ready for a date-partitioned write.
    """
    bucketed = trips.withColumns({"_slot": _slot(), "_taken": lit(None).cast("long")})
    if taken is not None:
        # Union in each prefix's highest existing id as an extra row to avoid a join shuffle.
        by_prefix = taken.groupBy(shiftright("trip_id", SEQUENCE_BITS).alias("_slot"))
        max_ids = by_prefix.agg(F.max("trip_id").alias("_taken"))
        bucketed = bucketed.unionByName(max_ids, allowMissingColumns=True)

    window = Window.partitionBy(DATE_COLUMN, "_slot").orderBy("_taken", *TRIP_COLUMNS)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_id = coalesce(
        F.max("_taken").over(full_window), shiftleft("_slot", SEQUENCE_BITS) - 1
    )
    numbered = (
        bucketed.withColumn(DATE_COLUMN, _slot_to_date("_slot"))
        .repartitionByRange(DATE_COLUMN, "_slot")
        .withColumn("_id", last_id + row_number().over(window))
        .where("_taken IS NULL")
    )
    in_range = shiftright("_id", SEQUENCE_BITS) == col("_slot")
    trip_id = when(in_range, col("_id")).otherwise(
        raise_error("a day has run out of trip ids")
    )
    return numbered.select(*trips.columns, trip_id.alias("trip_id"), DATE_COLUMN)


def _slot() -> Column:
    ordinal = datediff(pickup_date(), lit(FIRST_DAY)) + 1
    day = least(greatest(ordinal, lit(0)), lit(date.max.toordinal())).cast("long")
    bucket = pmod(xxhash64(*TRIP_COLUMNS), lit(2**BUCKET_BITS))
    return shiftleft(day, BUCKET_BITS) + bucket


def _slot_to_date(prefix_column: str) -> Column:
    day = shiftright(prefix_column, BUCKET_BITS).cast("int")
    return when(day > 0, date_add(lit(FIRST_DAY), day - 1))


def is_trip_id_in_dates(dates: Collection[date | None]) -> Column:
    """Return whether ``trip_id`` is in the range ``with_trip_ids`` uses for any of ``dates``.

    The overall range filter is pushed down to the Parquet scan to skip files from other periods.
    """
    days = sorted(day.toordinal() if day else 0 for day in dates)
    if not days:
        return lit(False)
    in_range = col("trip_id").between(
        days[0] << DAY_SHIFT, ((days[-1] + 1) << DAY_SHIFT) - 1
    )
    return in_range & shiftright("trip_id", DAY_SHIFT).isin(days)


def assign_stable_trip_ids(feed: DataFrame) -> DataFrame:
    """Return each distinct ``record_id`` with a ``trip_id`` and the trip's ``first_record_id``.

    The id is a hash of the 19 trip columns, so it is stable across reruns and separate loads. A
    second, independent hash detects distinct trips that share an id, which raises ``IdCollision``.
    """
    content_id = fingerprint(TRIP_COLUMNS).alias("trip_id")
    checksum = fingerprint(TRIP_COLUMNS, seed=1).alias("witness")
    records = materialize(feed.select("record_id", content_id, checksum).distinct())
    duplicates = materialize(
        records.groupBy("trip_id")
        .agg(
            count("*").alias("records"),
            F.min("record_id").alias("first_record_id"),
            (F.min("witness") != F.max("witness")).alias("collides"),
        )
        .where("records > 1")
    )
    collision = duplicates.where("collides").first()
    if collision:
        raise IdCollision(f"different trips share the id {collision.trip_id}")
    return skewed_lookup_join(records, duplicates, ["trip_id"], "records").select(
        "record_id",
        "trip_id",
        coalesce("first_record_id", "record_id").alias("first_record_id"),
    )
