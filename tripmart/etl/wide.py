"""Denormalized trip views for dashboards and SQL, and other star schema joins."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, when, year

from tripmart.etl.compact import is_packed_from_key
from tripmart.etl.star import (
    DATETIME,
    DIMENSIONS,
    DROPOFF_LOCATION,
    FACT_TABLE,
    PAYMENT_TYPE,
    PICKUP_LOCATION,
    Dimension,
    Star,
    is_packed_between,
    is_picked_up_between,
    read_star_from_catalog,
)
from tripmart.functions.clock import calendar_attributes_sql
from tripmart.functions.measures import revenue, trip_count
from tripmart.functions.trips import (
    DURATION_MINUTES_SQL,
    TIP_PERCENTAGE_SQL,
    pickup_hour,
)
from tripmart.operators.reshape import summarise
from tripmart.operators.skew import plan_salting
from tripmart.operators.thinning import key_hash, split_by_keys, with_key_match
from tripmart.schema import AMOUNTS, DROPOFF, DROPOFF_POINT, PICKUP, PICKUP_POINT
from tripmart.session import run_concurrently
from tripmart.sources.catalog import publish_view, quoted
from tripmart.workspace import materialize

WIDE_VIEW = "tbl_analytics"
DETAIL_VIEW = "vw_trip_details"

# Recomputing the calendar attributes is cheaper than looking them up.
WIDE_COLUMNS = (
    "trip_id",
    "vendorid",
    PICKUP,
    DROPOFF,
    *calendar_attributes_sql(PICKUP, "pick"),
    "passenger_count",
    "trip_distance",
    "rate_code_name",
    "store_and_fwd_flag",
    *PICKUP_POINT,
    *DROPOFF_POINT,
    "payment_type_name",
    *AMOUNTS,
    f"{TIP_PERCENTAGE_SQL} AS tip_percentage",
    f"{DURATION_MINUTES_SQL} AS duration_minutes",
)


def publish_wide_view(
    spark: SparkSession, database: str, view: str = WIDE_VIEW
) -> DataFrame:
    """Create or replace the view with one row per fact row and all seven dimensions resolved.

    The last column, ``datetime_id``, lets ``filter_view_by_dates`` push its filter down to the fact
    table scan. Salting is tuned to the current hot keys, but results stay correct as data grows.
    """
    query = _build_view_sql(spark, database, list(DIMENSIONS.values()), WIDE_COLUMNS)
    return publish_view(spark, database, view, query)


def publish_detail_view(
    spark: SparkSession, database: str, view: str = DETAIL_VIEW
) -> DataFrame:
    """Create or replace a variant of the wide view without coordinates, for non-map queries.

    It stays cheap to query even when coordinates are too precise to be packed into their ids.
    """
    locations = (PICKUP_LOCATION, DROPOFF_LOCATION)
    dimensions = [
        dimension for dimension in DIMENSIONS.values() if dimension not in locations
    ]
    columns = [
        column
        for column in WIDE_COLUMNS
        if column not in (*PICKUP_POINT, *DROPOFF_POINT)
    ]
    return publish_view(
        spark, database, view, _build_view_sql(spark, database, dimensions, columns)
    )


def filter_view_by_dates(
    view: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter the wide or detail view to pickups from ``first`` to ``last``, inclusive.

    The dates are also expressed as an id range so the scan can skip other periods.
    """
    is_candidate = is_packed_between(first, last) | (col(DATETIME.id_column) < 0)
    return view.where(is_candidate & is_picked_up_between(first, last))


def join_trip_dimensions(spark: SparkSession, database: str) -> DataFrame:
    """Return the wide view's rows using the values currently stored in the dimension tables.

    Unlike the view, this validates every packed id against its dimension, shuffling only the ids.
    An id is unpacked directly if it matches exactly one member and encodes that member's natural
    key. Only trips with a hashed or inconsistent id are shuffled through the joins as full rows.
    """
    star = read_star_from_catalog(spark, database)
    large_dims = [dimension for dimension in DIMENSIONS.values() if dimension.fields]
    inconsistent_hashes = run_concurrently(
        spark, lambda dim: materialize(_find_inconsistent_ids(star, dim)), large_dims
    )

    fact = star(FACT_TABLE)
    lookup_conditions = []
    unpack_exprs = []
    for dimension, hashes in zip(large_dims, inconsistent_hashes):
        key, flag_column = dimension.id_column, f"{dimension.name}_in_doubt"
        fact = with_key_match(fact, [key], hashes, flag_column)
        lookup_conditions.append(f"{key} < 0 OR {flag_column}")
        unpack_exprs += [
            f"{sql} AS {name}" for name, sql in dimension.unpacked_key_sql(key).items()
        ]
    needs_lookup = expr(f"({' OR '.join(lookup_conditions)}) IS TRUE")

    unresolved = materialize(fact.where(needs_lookup).select(star(FACT_TABLE).columns))
    overrides = {FACT_TABLE: unresolved}
    for dimension in large_dims:
        table = dimension.table
        keys = [dimension.id_column]
        overrides[table], _ = split_by_keys(
            star(table), keys, unresolved.select(key_hash(keys))
        )

    columns = ", ".join(WIDE_COLUMNS)
    dimensions = list(DIMENSIONS.values())
    query = f"""
        SELECT {columns} FROM {{confirmed}} {_code_joins_sql(database, dimensions)}
        UNION ALL
        SELECT {columns} {star_joins_sql(spark, database, dimensions, overrides)}"""
    return spark.sql(
        query,
        confirmed=fact.where(~needs_lookup).selectExpr("*", *unpack_exprs),
        **overrides,
    )


def _find_inconsistent_ids(star: Star, dimension: Dimension) -> DataFrame:
    """Return the ``key_hash`` of each packed id whose member is missing, duplicated or modified."""
    key = dimension.id_column
    # Modified members have weight 2, so the sum is 1 only for a single valid member.
    weight = when(is_packed_from_key(dimension), 1).otherwise(2)
    members = star(dimension.table).select(key, weight.alias("weight"))
    weighted_ids = members.union(star(FACT_TABLE).select(key, lit(0))).where(
        col(key) >= 0
    )
    weight_by_id = summarise(weighted_ids, key, weight=F.sum("weight"))
    return weight_by_id.where("weight != 1").select(key_hash([key]))


def _build_view_sql(
    spark: SparkSession,
    database: str,
    dimensions: Sequence[Dimension],
    columns: Sequence[str],
) -> str:
    """Build the SQL query for a denormalized view.

    Packed ids encode their natural key, so only rows with a hashed id join the large dimensions.
    """
    fact = quoted(database, FACT_TABLE)
    large_dims = [dimension for dimension in dimensions if dimension.fields]
    has_hashed_id = " OR ".join(
        f"{dimension.id_column} < 0" for dimension in large_dims
    )
    salting_plans = plan_salting(
        spark.table(fact).where(has_hashed_id), [dim.id_column for dim in large_dims]
    )

    unpack_exprs, lookup_exprs, joins = [], [], []
    for dimension in large_dims:
        table = dimension.table
        key = dimension.id_column
        salting = salting_plans[dimension.id_column]
        for name, value in dimension.unpacked_key_sql(f"fact.{key}").items():
            unpack_exprs.append(f"{value} AS {name}")
            lookup_exprs.append(
                f"IF(fact.{key} < 0, {table}.{name}, {value}) AS {name}"
            )
        members = salting.members_sql(f"{quoted(database, table)} WHERE {key} < 0")
        condition = salting.condition_sql("fact", "trip_id", table)
        joins.append(f"LEFT JOIN {members} AS {table} ON {condition}")
    return f"""
        SELECT {", ".join(columns)}, {DATETIME.id_column}
        FROM (
            SELECT fact.*, {", ".join(unpack_exprs)}
            FROM {fact} AS fact WHERE ({has_hashed_id}) IS NOT TRUE
            UNION ALL
            SELECT fact.*, {", ".join(lookup_exprs)}
            FROM (SELECT * FROM {fact} WHERE {has_hashed_id}) AS fact {" ".join(joins)}
        ) {_code_joins_sql(database, dimensions)}"""


def _code_joins_sql(database: str, dimensions: Sequence[Dimension]) -> str:
    return " ".join(
        f"LEFT JOIN {quoted(database, dimension.table)} USING ({dimension.id_column})"
        for dimension in dimensions
        if not dimension.fields
    )


def star_joins_sql(
    spark: SparkSession,
    database: str,
    dimensions: Sequence[Dimension],
    overrides: Mapping[str, DataFrame] | None = None,
) -> str:
    """Build the FROM clause that joins a registered fact table to ``dimensions``.

    Spark broadcasts small tables based on file size. Potentially large dimensions are salted and
    joined first, so their shuffles don't include the other dimensions' name columns. ``overrides``
    replaces those dimensions or the fact table, and must also be passed to ``spark.sql``.
    """
    overrides = overrides or {}

    def resolve_table(table: str) -> str:
        return f"{{{table}}}" if table in overrides else quoted(database, table)

    fact = overrides.get(FACT_TABLE, spark.table(quoted(database, FACT_TABLE)))
    large_dims = [dimension for dimension in dimensions if dimension.grows_with_trips]
    salting_plans = plan_salting(
        fact, [dimension.id_column for dimension in large_dims]
    )

    clauses = [f"FROM {resolve_table(FACT_TABLE)} AS fact"]
    for dimension in large_dims:
        salting = salting_plans[dimension.id_column]
        members = salting.members_sql(resolve_table(dimension.table))
        condition = salting.condition_sql("fact", "trip_id", dimension.table)
        clauses.append(f"LEFT JOIN {members} AS {dimension.table} ON {condition}")
    return "\n".join([*clauses, _code_joins_sql(database, dimensions)])


def trip_listing(star: Star) -> DataFrame:
    """Return pickup hour, payment name and amount of trips with both timestamps and a payment code."""
    joined = _with_pickup_times(star).join(
        star(PAYMENT_TYPE.table), PAYMENT_TYPE.id_column
    )
    return joined.select("trip_id", pickup_hour(), "payment_type_name", "total_amount")


def revenue_by_month(star: Star) -> DataFrame:
    """Aggregate trip count and revenue from the star schema by pickup year and month."""
    return summarise(
        _with_pickup_times(star),
        year(PICKUP).alias("pick_year"),
        month(PICKUP).alias("pick_month"),
        trips=trip_count(),
        revenue=revenue(),
    ).orderBy("pick_year", "pick_month")


def _with_pickup_times(star: Star) -> DataFrame:
    """Return fact rows that have a datetime id, with pickup time. Only hashed ids need a join."""
    fact, key = star(FACT_TABLE), DATETIME.id_column
    pickup = expr(DATETIME.unpacked_key_sql(key)[PICKUP])
    unpacked = fact.where(f"{key} >= 0").withColumn(PICKUP, pickup)
    joined = fact.where(f"{key} < 0").join(
        star(DATETIME.table).select(key, PICKUP), key
    )
    return unpacked.unionByName(joined)
