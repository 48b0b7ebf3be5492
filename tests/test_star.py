"""Tests for the star schema tables, surrogate keys and dimension joins."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    numbered,
    read_stored_rows,
    trip,
    values_of,
    write_parquet,
)
from tripmart.etl import queries, star, wide
from tripmart.etl.load import register_tables
from tripmart.etl.transform import revise_star, transform, write_star
from tripmart.incremental.star_merge import merge_into_star
from tripmart.quality.integrity import require_integrity
from tripmart.schema import AMOUNTS, DROPOFF, DROPOFF_POINT, PICKUP, PICKUP_POINT, TRIPS
from tripmart.session import temporary_settings

DIMENSION_QUERIES = {
    "datetime_dim": queries.dim_datetime,
    "passenger_count_dim": queries.dim_passenger_count,
    "trip_distance_dim": queries.dim_trip_distance,
    "rate_code_dim": queries.dim_rate_code,
    "pickup_location_dim": queries.dim_pickup_location,
    "dropoff_location_dim": queries.dim_dropoff_location,
    "payment_type_dim": queries.dim_payment_type,
}


def test_separately_built_fact_and_dimensions_match_source_trips(spark, data_dir):
    trips = {row["trip_id"]: row for row in read_stored_rows(data_dir, "trips")}
    facts = queries.transform_star(spark, data_dir).toArrow().to_pylist()
    assert sorted(fact["trip_id"] for fact in facts) == sorted(trips)
    copied_cols = ("vendorid", "store_and_fwd_flag", *AMOUNTS)
    for fact in facts:
        assert values_of(fact, copied_cols) == values_of(
            trips[fact["trip_id"]], copied_cols
        )

    for table, dimension in star.DIMENSIONS.items():
        rows = DIMENSION_QUERIES[table](spark, data_dir).toArrow().to_pylist()
        ids_by_key = {
            values_of(row, dimension.key): row[dimension.id_column] for row in rows
        }
        assert set(ids_by_key) == {
            values_of(row, dimension.key) for row in trips.values()
        }
        assert len(set(ids_by_key.values()) - {None}) == len(rows)
        for fact in facts:
            key = values_of(trips[fact["trip_id"]], dimension.key)
            assert fact[dimension.id_column] == (
                None if None in key else ids_by_key[key]
            )


def test_calendar_attributes_use_local_time(spark, data_dirs):
    attributes = ("hour", "day", "month", "year", "weekday")
    for row in queries.dim_datetime(spark, data_dirs["awkward"]).collect():
        for prefix, ts in (("pick", row[PICKUP]), ("drop", row[DROPOFF])):
            actual = [row[f"{prefix}_{name}"] for name in attributes]
            expected = ts and [
                ts.hour,
                ts.day,
                ts.month,
                ts.year,
                ts.isoweekday() % 7 + 1,
            ]
            assert actual == (expected or [None] * 5)


def test_rate_and_payment_codes_map_to_names(spark):
    codes = [1, 2, 3, 4, 5, 6, 0, 99, None]
    trips_df = make_df(
        spark, [trip(ratecodeid=code, payment_type=code) for code in codes]
    )
    rate_names = {row[1]: row[2] for row in star.RATE_CODE.members(trips_df).collect()}
    payment_names = {
        row[1]: row[2] for row in star.PAYMENT_TYPE.members(trips_df).collect()
    }
    assert [(rate_names[code], payment_names[code]) for code in codes] == [
        ("Standard rate", "Credit card"),
        ("JFK", "Cash"),
        ("Newark", "No charge"),
        ("Nassau or Westchester", "Dispute"),
        ("Negotiated fare", "Unknown"),
        ("Group ride", "Voided trip"),
        *[("Unknown", "Unknown")] * 3,
    ]


def compute_member_ids(spark, dimension, keys) -> list[int]:
    trips_df = make_df(spark, [dict(zip(dimension.key, key)) for key in keys])
    return [
        row[0] for row in trips_df.select(dimension.member_id(for_nulls=True)).collect()
    ]


@pytest.mark.parametrize(
    ("dimension", "ordinary", "odd"),
    [
        (
            star.DATETIME,
            [
                (datetime(1970, 1, 1), datetime(1969, 1, 1)),
                (NOON, datetime(2001, 1, 1)),
                (NOON, NOON),
                (NOON, NOON + timedelta(seconds=1)),
                (datetime(2105, 1, 1), datetime(2135, 1, 1)),
            ],
            [
                (NOON, NOON + timedelta(microseconds=1)),
                (datetime(2105, 1, 1, microsecond=1),) * 2,
                (datetime(1969, 12, 31, 23, 59, 59),) * 2,
                (datetime(9999, 1, 1), NOON),
                (None, NOON),
                (NOON, None),
                (None, None),
            ],
        ),
        (
            star.PICKUP_LOCATION,
            [
                (-90.0, -180.0),
                (0.0, -1e-7),
                (0.0, 0.0),
                (40.7512345, -73.98),
                (90.0, 180.0),
            ],
            [
                (0.0, 1e-8),
                (407.5, -73.98),
                (40.0, -739.8),
                (1e300, -1e300),
                (None, 5.0),
                (5.0, None),
            ],
        ),
        (
            star.TRIP_DISTANCE,
            [(0.0,), (1e-6,), (21510.0,)],
            [(-1.0,), (1e-7,), (1e300,), (None,)],
        ),
    ],
    ids=["datetime", "location", "distance"],
)
def test_packed_ids_preserve_order_and_hashed_ids_are_disjoint(
    spark, dimension, ordinary, odd
):
    packed_ids = compute_member_ids(spark, dimension, ordinary)
    hashed_ids = compute_member_ids(spark, dimension, odd)
    assert packed_ids == sorted(set(packed_ids)) and min(packed_ids) >= 0
    assert len(set(hashed_ids)) == len(odd) and max(hashed_ids) < 0


def test_negative_zero_is_normalized(spark):
    members = star.TRIP_DISTANCE.members(
        make_df(spark, [trip(trip_distance=-0.0)])
    ).collect()
    assert [str(row.trip_distance) for row in members] == ["0.0"]


def test_link_nulls_assigns_foreign_keys_for_null_natural_keys(spark):
    trips_df = make_df(spark, [{}])
    fact = star.build_fact(trips_df, link_nulls=True).first()
    for dimension in star.DIMENSIONS.values():
        assert fact[dimension.id_column] == dimension.members(trips_df).first()[0]


def test_hash_collisions_resolve_deterministically(
    spark, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(star, "surrogate_key", lambda *_: lit(-1).cast("long"))
    rows = numbered(
        trip(minutes=n % 4 + 1, trip_distance=float(n % 2)) for n in range(6)
    )
    facts = []
    for name, ordered_rows in {"forwards": rows, "backwards": rows[::-1]}.items():
        folder = str(tmp_path / name)
        write_star(make_df(spark, ordered_rows), folder)
        facts.append(
            set(star.read_star_from_folder(spark, folder)(star.FACT_TABLE).collect())
        )
    assert facts[0] == facts[1] and len({row.datetime_id for row in facts[0]}) == 4

    new_rows = [
        trip(minutes=3, trip_distance=1.0),
        trip(minutes=0.5, pickup_latitude=1.0),
    ]
    assert merge_into_star(make_df(spark, new_rows), folder)["datetime_dim"] == 1
    require_integrity(star.read_star_from_folder(spark, folder))
    register_tables(spark, folder, database)
    columns = (DROPOFF, "trip_distance", "pickup_latitude")
    expected = [values_of(row, columns) for row in rows + new_rows]
    assert_same_rows(wide.publish_wide_view(spark, database).select(*columns), expected)


def test_star_supports_all_timestamps_having_fractional_seconds(
    spark, tmp_path, database
):
    rows = [trip(NOON + timedelta(hours=n, microseconds=n + 1)) for n in range(200)]
    write_star(make_df(spark, rows), str(tmp_path))
    register_tables(spark, str(tmp_path), database)
    view = wide.publish_wide_view(spark, database)
    assert_same_rows(view.select(PICKUP), [(row[PICKUP],) for row in rows])
    assert wide.filter_view_by_dates(view, last=NOON.date()).count() == 12
    assert (
        wide.revenue_by_month(star.read_star_from_catalog(spark, database))
        .first()
        .trips
        == 200
    )


def test_transform_rerun_overwrites_star(spark, tmp_path):
    folder = str(tmp_path / "mart")
    for num_trips in (3, 1):
        trips = numbered(trip(minutes=n) for n in range(num_trips))
        row_counts = transform(
            spark, write_parquet(tmp_path / "in", trips, TRIPS), folder
        )
    read_table = star.read_star_from_folder(spark, folder)
    assert row_counts == {
        table: read_table(table).count() for table in star.STAR_TABLES
    }
    assert set(row_counts.values()) == {1}


def test_transform_rejects_input_with_missing_column(spark, tmp_path):
    source = write_parquet(tmp_path / "in", [trip()], StructType(TRIPS.fields[1:]))
    with pytest.raises(AnalysisException, match="trip_id"):
        transform(spark, source, str(tmp_path / "mart"))


def test_wide_view_avoids_join_skew_on_hot_and_null_keys(spark, tmp_path, database):
    latitudes = [(40.0, None, 41 + n / 10_000)[n % 3] for n in range(9000)]
    trips = numbered(trip(dropoff_latitude=latitude) for latitude in latitudes)
    transform(
        spark, write_parquet(tmp_path / "in", trips, TRIPS), str(tmp_path / "mart")
    )
    register_tables(spark, str(tmp_path / "mart"), database)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        view = wide.publish_wide_view(spark, database)
        assert [
            row.dropoff_latitude for row in view.orderBy("trip_id").collect()
        ] == latitudes

        joins = wide.star_joins_sql(spark, database, [star.DROPOFF_LOCATION])
        counts = (
            spark.sql(f"SELECT spark_partition_id() AS task {joins}")
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in counts.collect()) < 9000 / 4


@pytest.mark.parametrize("folder", ["awkward", "extremes"])
def test_unpacked_ids_match_dimension_joins(spark, data_dirs, folder):
    database = queries.build_and_register_star(spark, data_dirs[folder])
    view = wide.publish_wide_view(spark, database).drop("datetime_id")
    assert set(view.collect()) == set(
        wide.join_trip_dimensions(spark, database).collect()
    )
    joins = wide.star_joins_sql(spark, database, list(star.DIMENSIONS.values()))
    joined_df = spark.sql(f"SELECT {', '.join(wide.WIDE_COLUMNS)} {joins}")
    assert set(view.collect()) == set(joined_df.collect())


def test_dimension_join_exposes_missing_duplicate_and_modified_members(
    spark, tmp_path, database
):
    latitudes = [40.1, 40.2, 40.3, 40.4, 40.123456789, None]
    folder = str(tmp_path / "mart")
    write_star(
        make_df(spark, [trip(pickup_latitude=latitude) for latitude in latitudes]),
        folder,
    )
    table = star.PICKUP_LOCATION.table
    dim_df = star.read_star_from_folder(spark, folder)(table)
    corrupt_df = dim_df.where("pickup_latitude != 40.1").replace(
        40.3, 7.0, "pickup_latitude"
    )
    revise_star(
        folder, {table: corrupt_df.union(dim_df.where("pickup_latitude = 40.2"))}
    )
    register_tables(spark, folder, database)
    actual = wide.join_trip_dimensions(spark, database).select(
        "trip_id", "pickup_latitude", PICKUP
    )
    expected = [
        (0, None),
        (1, 40.2),
        (1, 40.2),
        (2, 7.0),
        (3, 40.4),
        (4, 40.123456789),
        (5, None),
    ]
    assert_same_rows(actual, [(*row, NOON) for row in expected])


def test_detail_view_matches_wide_view_without_location_columns(spark, data_dirs):
    database = queries.build_and_register_star(spark, data_dirs["awkward"])
    detail_view = wide.publish_detail_view(spark, database)
    expected = wide.publish_wide_view(spark, database).drop(
        *PICKUP_POINT, *DROPOFF_POINT
    )
    assert detail_view.columns == expected.columns
    assert_same_rows(detail_view, expected.collect())
    assert not any("location_dim" in path for path in detail_view.inputFiles())


@pytest.mark.parametrize("folder", ["awkward", "extremes"])
def test_filter_star_by_dates_returns_trips_in_range(spark, data_dirs, folder):
    full_star = star.read_star_from_folder(
        spark, queries.materialize_star(spark, data_dirs[folder])
    )
    trips = [row for row in read_stored_rows(data_dirs[folder], "trips") if row[PICKUP]]
    for start, end in [
        (date(2023, 12, 1), date(2024, 1, 31)),
        (None, date(1969, 12, 31)),
        (date(2024, 2, 1), None),
        (date(9999, 1, 1), None),
    ]:
        filtered_star = star.filter_star_by_dates(full_star, start, end)
        in_range = [
            t
            for t in trips
            if (start or date.min) <= t[PICKUP].date() <= (end or date.max)
        ]
        expected_ids = [(row["trip_id"],) for row in in_range if row[DROPOFF]]
        assert_same_rows(filtered_star(star.FACT_TABLE).select("trip_id"), expected_ids)
        expected_keys = {values_of(row, star.DATETIME.key) for row in in_range}
        assert_same_rows(
            filtered_star(star.DATETIME.table).select(PICKUP, DROPOFF), expected_keys
        )
