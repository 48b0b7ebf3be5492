"""Tests that approximate queries match brute-force results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import read_stored_rows, values_of
from tripmart.etl.star import DIMENSIONS
from tripmart.functions.labels import PAYMENT_TYPES
from tripmart.plans import queries
from tripmart.schema import DROPOFF, PICKUP, PICKUP_POINT


@pytest.fixture(params=["sf0.1", "sf0.001", "awkward", "single", "nulls", "empty"])
def data_dir(request, data_dirs) -> str:
    """Return each dataset's path, including the largest sample, where the sketches are lossy."""
    return data_dirs[request.param]


def get_pickup_month(row):
    return row[PICKUP].date().replace(day=1)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_month = defaultdict(list)
    for row in read_stored_rows(data_dir, "trips"):
        if None not in values_of(row, (PICKUP, DROPOFF, "total_amount")):
            amounts_by_month[get_pickup_month(row)].append(row["total_amount"])
    rows = queries.approx_revenue_percentiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(amounts_by_month)
    for month, percentile, count, value in rows:
        values = sorted(amounts_by_month[month])
        lower = bisect_left(values, value)
        upper = bisect_right(values, value)
        assert count == len(values) and lower < upper
        assert (
            100 * lower / count <= percentile + 0.1
            and 100 * upper / count >= percentile - 0.1
        )


def test_approx_cohort_counts_are_within_five_percent(spark, data_dir):
    cohorts = defaultdict(list)
    for row in read_stored_rows(data_dir, "trip_feed"):
        if None not in values_of(row, (PICKUP, DROPOFF, "payment_type")):
            payment_name = PAYMENT_TYPES.get(row["payment_type"], "Unknown")
            cohorts[payment_name, get_pickup_month(row)].append(values_of(row))
    rows = queries.approx_cohort_trips(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(cohorts)
    for payment_name, month, record_count, estimate in rows:
        assert record_count == len(cohorts[payment_name, month])
        assert estimate == pytest.approx(
            len(set(cohorts[payment_name, month])), rel=0.05
        )


def test_approx_dimension_sizes_are_within_five_percent(spark, data_dir):
    trips = read_stored_rows(data_dir, "trips")
    rows = queries.approx_dimension_sizes(spark, data_dir).collect()
    assert [row.dimension for row in rows] == list(DIMENSIONS)
    for table, non_null_key_count, estimate in rows:
        keys = [values_of(trip, DIMENSIONS[table].key) for trip in trips]
        assert non_null_key_count == sum(None not in key for key in keys)
        assert estimate == pytest.approx(len(set(keys)), rel=0.05)


def test_busy_pickup_points_match_exact_counts_at_half_percent_threshold(
    spark, data_dir
):
    points = [
        values_of(row, PICKUP_POINT) for row in read_stored_rows(data_dir, "trips")
    ]
    counts = Counter(point for point in points if None not in point)
    total = counts.total()
    expected = {
        (*point, count, total)
        for point, count in counts.items()
        if 200 * count >= total
    }
    assert (
        set(map(tuple, queries.approx_busy_pickup_points(spark, data_dir).collect()))
        == expected
    )
