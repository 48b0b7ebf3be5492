"""Star schema definition: one fact table and seven dimensions.

Each dimension member's surrogate key (id) is derived from its natural key, so building the fact
table needs no join or shuffle, and ids are consistent across runs and loads. See ``collisions``
for the rare exceptions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, unix_date, when

from tripmart.etl.editions import Edition
from tripmart.functions.clock import (
    EPOCH,
    SECONDS_PER_DAY,
    calendar_attributes_sql,
    day_number,
    plus_seconds_sql,
    seconds_between_sql,
)
from tripmart.functions.keys import (
    PACKED_BITS,
    BitField,
    all_not_null,
    surrogate_key,
    unpack_fields_sql,
)
from tripmart.functions.labels import UNKNOWN, payment_name, rate_name
from tripmart.functions.trips import pickup_date
from tripmart.schema import AMOUNTS, DROPOFF, DROPOFF_POINT, PICKUP, PICKUP_POINT
from tripmart.sources.catalog import quoted
from tripmart.sources.tables import read_table

FACT_TABLE = "fact_table"

# Sentinel id for the null member of a code dimension, just above the signed 32-bit range.
NULL_CODE_ID = 2**31

# Looks up a star schema table by name.
Star = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension with a natural ``key`` and, if it has more attributes, its full ``columns`` list.

    ``fields`` define how the key is bit-packed into an id. If empty, the key is an integer code used
    as the id. ``key_from`` converts SQL for the fields into SQL for the key, where the two differ.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[BitField, ...] = ()
    columns: Callable[[], list[Column | str]] | None = None
    grows_with_trips: bool = False
    key_from: Callable[..., list[str]] | None = None

    @property
    def table(self) -> str:
        """The dimension's table name."""
        return f"{self.name}_dim"

    @property
    def id_column(self) -> str:
        """The name of the surrogate key column in both the dimension and the fact table."""
        return f"{self.name}_id"

    def has_key(self) -> Column:
        """Return a predicate for trips whose natural key contains no nulls."""
        return all_not_null(self.key)

    def members(self, trips: DataFrame) -> DataFrame:
        """Return one row per distinct natural key, including keys that contain nulls.

        Rows are sorted by id within each partition to enable data skipping on the stored table.
        """
        attribute_columns = self.columns() if self.columns else self.key
        return (
            trips.select(*self.key)
            .distinct()
            .select(self.member_id(for_nulls=True), *self.key)
            .sortWithinPartitions(self.id_column)
            .select(self.id_column, *attribute_columns)
        )

    def member_id(self, for_nulls: bool) -> Column:
        """Derive the id from the natural key. Keys with nulls get an id only with ``for_nulls``."""
        if self.fields:
            return surrogate_key(self.key, self.fields, for_nulls).alias(self.id_column)
        code = col(self.key[0]).cast("long")
        return (coalesce(code, lit(NULL_CODE_ID)) if for_nulls else code).alias(
            self.id_column
        )

    def unpacked_key_sql(self, packed_id: str) -> dict[str, str]:
        """Return SQL that decodes each natural key column from a packed (non-negative) id."""
        values = unpack_fields_sql(packed_id, self.fields)
        return dict(zip(self.key, self.key_from(*values) if self.key_from else values))


def _labelled_dimension(
    name: str, code_column: str, label: Callable[[], Column]
) -> Dimension:
    def get_columns() -> list[Column | str]:
        return [code_column, coalesce(label(), lit(UNKNOWN)).alias(f"{name}_name")]

    return Dimension(name, (code_column,), columns=get_columns)


def _location_dimension(name: str, coordinate_columns: tuple[str, str]) -> Dimension:
    """Define a location dimension. Any coordinates with up to 7 decimals (~1 cm) pack into an id."""
    fields = (
        BitField(coordinate_columns[0], 31, steps_per_unit=10**7, signed=True),
        BitField(coordinate_columns[1], 32, steps_per_unit=10**7, signed=True),
    )
    return Dimension(name, coordinate_columns, fields, grows_with_trips=True)


def _datetime_columns() -> list[Column | str]:
    pickup = map(expr, calendar_attributes_sql(PICKUP, "pick"))
    dropoff = map(expr, calendar_attributes_sql(DROPOFF, "drop"))
    return [PICKUP, *pickup, DROPOFF, *dropoff]


def _unpack_timestamps_sql(pickup_second: str, duration: str) -> list[str]:
    dropoff_second = f"{pickup_second} + {duration}"
    return [
        plus_seconds_sql(EPOCH, second) for second in (pickup_second, dropoff_second)
    ]


# Packable range: whole-second pickups from 1970 to 2105, with the dropoff within 34 years.
DATETIME = Dimension(
    "datetime",
    (PICKUP, DROPOFF),
    (
        BitField(seconds_between_sql(EPOCH, PICKUP), 32),
        BitField(seconds_between_sql(PICKUP, DROPOFF), 31, signed=True),
    ),
    _datetime_columns,
    grows_with_trips=True,
    key_from=_unpack_timestamps_sql,
)
PASSENGER_COUNT = Dimension("passenger_count", ("passenger_count",))
TRIP_DISTANCE = Dimension(
    "trip_distance",
    ("trip_distance",),
    (BitField("trip_distance", 52, steps_per_unit=10**6),),
    grows_with_trips=True,
)
RATE_CODE = _labelled_dimension("rate_code", "ratecodeid", rate_name)
PICKUP_LOCATION = _location_dimension("pickup_location", PICKUP_POINT)
DROPOFF_LOCATION = _location_dimension("dropoff_location", DROPOFF_POINT)
PAYMENT_TYPE = _labelled_dimension("payment_type", "payment_type", payment_name)

DIMENSIONS = {
    dimension.table: dimension
    for dimension in (
        DATETIME,
        PASSENGER_COUNT,
        TRIP_DISTANCE,
        RATE_CODE,
        PICKUP_LOCATION,
        DROPOFF_LOCATION,
        PAYMENT_TYPE,
    )
}
STAR_TABLES = (*DIMENSIONS, FACT_TABLE)


def build_fact(
    trips: DataFrame,
    link_nulls: bool = False,
    remapped_members: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build one fact row per trip. With ``link_nulls``, keys with nulls also get a foreign key.

    ``remapped_members`` maps dimension table names to the members whose ids require a lookup.
    """
    ids = {
        table: dimension.member_id(link_nulls)
        for table, dimension in DIMENSIONS.items()
    }
    for table, members in (remapped_members or {}).items():
        natural_key = struct(*DIMENSIONS[table].key)
        id_column = DIMENSIONS[table].id_column
        id_overrides = members.select(
            natural_key.alias(f"{table}_key"), col(id_column).alias(table)
        )
        trips = trips.join(id_overrides, natural_key == col(f"{table}_key"), "left")
        ids[table] = when(ids[table].isNotNull(), coalesce(table, ids[table])).alias(
            id_column
        )

    before_flag = (DATETIME, PASSENGER_COUNT, TRIP_DISTANCE, RATE_CODE)
    after_flag = (PICKUP_LOCATION, DROPOFF_LOCATION, PAYMENT_TYPE)
    return trips.select(
        "trip_id",
        "vendorid",
        *(ids[dimension.table] for dimension in before_flag),
        "store_and_fwd_flag",
        *(ids[dimension.table] for dimension in after_flag),
        *AMOUNTS,
    )


def read_star_from_folder(spark: SparkSession, folder: str) -> Star:
    """Read the star schema under ``folder``. Accessing an incomplete table raises an error."""
    snapshot = Edition(spark, folder)
    return cache(lambda table: read_table(spark, snapshot.path(table)))


def read_star_from_catalog(spark: SparkSession, database: str) -> Star:
    """Read the star schema registered in ``database``."""
    return lambda table: spark.table(quoted(database, table))


def is_packed_between(first: date | None, last: date | None) -> Column:
    """Match packed datetime ids with a pickup in the inclusive date range. None is unbounded."""
    ids_per_day = SECONDS_PER_DAY << DATETIME.fields[1].bits
    min_id = max(day_number(first or date.min) * ids_per_day, 0)
    max_id = min((day_number(last or date.max) + 1) * ids_per_day, 2**PACKED_BITS) - 1
    return (
        col(DATETIME.id_column).between(min_id, max_id)
        if min_id <= max_id
        else lit(False)
    )


def is_picked_up_between(first: date | None, last: date | None) -> Column:
    """Match rows with a pickup in the inclusive date range. None is unbounded."""
    day_range = day_number(first or date.min), day_number(last or date.max)
    return unix_date(pickup_date()).between(*day_range)


def filter_star_by_dates(star: Star, first: date | None, last: date | None) -> Star:
    """Filter a star schema to trips that reference a pickup from ``first`` through ``last``.

    Packed ids are ordered by pickup time, so the date range maps to an id range. That filter needs
    no join and enables data skipping. Only the few hashed ids require a dimension lookup.
    """
    datetime_id = col(DATETIME.id_column)
    is_packed_in_range = is_packed_between(first, last)
    is_hashed_in_range = (datetime_id < 0) & is_picked_up_between(first, last)

    def filter_table(table: str) -> DataFrame:
        df = star(table)
        if DATETIME.id_column not in df.columns:
            return df
        hashed_members = star(DATETIME.table).where(is_hashed_in_range)
        hashed_matches = df.where(datetime_id < 0).join(
            hashed_members, DATETIME.id_column, "left_semi"
        )
        return df.where(is_packed_in_range).unionByName(hashed_matches)

    return filter_table
