"""Sketch-based estimates that shuffle a few kilobytes per task regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from tripmart.etl.star import DIMENSIONS
from tripmart.functions.keys import fingerprint
from tripmart.functions.labels import payment_name
from tripmart.functions.measures import trip_count
from tripmart.functions.trips import has_timestamps, pickup_month
from tripmart.operators.reshape import metric_rows, summarise
from tripmart.operators.skew import find_heavy_hitter_candidates
from tripmart.plans.maps import filter_with_coordinates
from tripmart.schema import PICKUP_POINT, TRIP_COLUMNS

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# Bounds the relative rank error of approximate percentiles at 1/4000.
RANK_ACCURACY = 4000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14


def approx_distinct(columns: Sequence[str]) -> Column:
    """Return an approximate distinct count aggregate over ``columns``, treating null as a value."""
    return hll_sketch_estimate(hll_sketch_agg(fingerprint(columns), REGISTER_BITS))


def monthly_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of ``total_amount`` per month, without interpolation."""
    monthly = summarise(
        trips.where(has_timestamps() & col("total_amount").isNotNull()),
        pickup_month().alias("pickup_month"),
        trips=trip_count(),
        values=percentile_approx(
            "total_amount", [p / 100 for p in percentiles], RANK_ACCURACY
        ),
    )
    rows = monthly.select(
        "pickup_month", "trips", posexplode("values").alias("place", "value")
    )
    percentile = lit(list(percentiles))[col("place")].alias("percentile")
    return rows.select("pickup_month", percentile, "trips", "value")


def estimate_cohort_trips(raw_trips: DataFrame) -> DataFrame:
    """Count records and estimate distinct trips by payment type and month, before deduplication."""
    valid_trips = raw_trips.where(has_timestamps() & col("payment_type").isNotNull())
    # Project the wide hash as a column so it uses codegen; in the sketch it would be interpreted.
    return summarise(
        valid_trips.withColumn("trip", fingerprint(TRIP_COLUMNS)),
        payment_name(),
        pickup_month().alias("cohort_month"),
        records=count("*"),
        approx_trips=least(approx_distinct(["trip"]), count("*")),
    )


def estimate_dimension_sizes(trips: DataFrame) -> DataFrame:
    """Return each dimension's estimated cardinality and the number of trips that reference it."""
    sizes = [
        (table, count_if(dimension.has_key()), approx_distinct(dimension.key))
        for table, dimension in DIMENSIONS.items()
    ]
    return metric_rows(trips, ("dimension", "keyed_trips", "approx_members"), sizes)


def busy_pickup_points(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return pickup points with at least ``min_share`` of the trips that have pickup coordinates.

    A sketch finds at most ``4 / min_share`` candidates. A second scan counts them and collapses all
    other points into one group, giving exact counts without shuffling every distinct point.
    """
    points = filter_with_coordinates(trips, PICKUP_POINT).withColumn(
        "point", xxhash64(*PICKUP_POINT)
    )
    is_candidate = col("point").isin(
        find_heavy_hitter_candidates(points, ["point"], min_share)["point"]
    )
    group_keys = [when(is_candidate, col(coord)).alias(coord) for coord in PICKUP_POINT]
    counts = summarise(points, *group_keys, approx_trips=trip_count()).withColumn(
        "located_trips", F.sum("approx_trips").over(Window.partitionBy())
    )
    is_heavy_hitter = col("approx_trips") / col("located_trips") >= min_share
    return (
        filter_with_coordinates(counts, PICKUP_POINT)
        .where(is_heavy_hitter)
        .orderBy(desc("approx_trips"), *PICKUP_POINT)
    )
