"""Trip revenue distributions and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.functions import decimals
from tripmart.functions.decimals import from_hundredths, round_half_up, share_of_total
from tripmart.functions.measures import mean_fare, revenue, revenue_cents, trip_count
from tripmart.functions.trips import has_timestamps
from tripmart.operators.outliers import compute_sigma_bounds, trim_outliers_iteratively
from tripmart.operators.quantiles import quantile, rank_values
from tripmart.operators.reshape import metric_rows, summarise
from tripmart.operators.statistics import correlation
from tripmart.schema import PICKUP
from tripmart.sources.tables import create_small_dataframe

# Percentiles to report, keyed by row label.
PERCENTILES = {
    "P10": 0.10,
    "P25": 0.25,
    "P50 (Median)": 0.50,
    "P75": 0.75,
    "P90": 0.90,
    "P95": 0.95,
    "P99": 0.99,
}

# Segment labels keyed by lower bound. All other amounts, including nulls, go to LOWEST_SEGMENT.
SEGMENTS = {50: "High Value (>= $50)", 20: "Medium Value ($20-$50)"}
LOWEST_SEGMENT = "Low Value (< $20)"

# Distance bucket edges, in miles.
DISTANCE_EDGES = (0, 1, 2, 5, 10, 20, 100)


def describe(trips: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, stddev, min, max and exact quartiles of revenue in one scan."""
    ranked_amounts = rank_values(trips, "total_amount")
    non_null_count = F.max("weight_total")
    total_cents = decimals.sum_hundredths("total_amount", weight="copies")
    mean_amount = ranked_amounts.agg(
        try_divide(total_cents, non_null_count * 100)
    ).scalar()
    variance = try_divide(F.sum(col("offset") ** 2 * col("copies")), non_null_count - 1)
    return summarise(
        ranked_amounts.withColumn("offset", col("total_amount") - mean_amount),
        total_trips=zeroifnull(F.sum("copies")),
        total_revenue=from_hundredths(total_cents),
        mean_revenue=from_hundredths(try_divide(total_cents, non_null_count)),
        std_dev_revenue=round_half_up(sqrt(variance)),
        min_revenue=round_half_up(F.min("total_amount")),
        max_revenue=round_half_up(F.max("total_amount")),
        median_revenue=round_half_up(quantile("total_amount", 0.5)),
        q1_revenue=round_half_up(quantile("total_amount", 0.25)),
        q3_revenue=round_half_up(quantile("total_amount", 0.75)),
    )


def percentile_table(
    trips: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Return one row per named revenue percentile, exact and unrounded."""
    metrics = [(name, quantile("total_amount", p)) for name, p in percentiles.items()]
    return metric_rows(
        rank_values(trips, "total_amount"), ("percentile", "value"), metrics
    )


def correlations(trips: DataFrame) -> DataFrame:
    """Correlate distance with revenue and tips, and passenger count with revenue.

    Trips with a null distance or passenger count are excluded.
    """
    return summarise(
        trips.where("trip_distance IS NOT NULL AND passenger_count IS NOT NULL"),
        distance_revenue_correlation=round_half_up(
            correlation("trip_distance", "total_amount"), 4
        ),
        passenger_revenue_correlation=round_half_up(
            correlation("passenger_count", "total_amount"), 4
        ),
        distance_tip_correlation=round_half_up(
            correlation("trip_distance", "tip_amount"), 4
        ),
    )


def highest_priced_outliers(
    trips: DataFrame, top_n: int = 50, sigmas: float = 3.0
) -> DataFrame:
    """Return the ``top_n`` highest-priced outliers beyond ``sigmas`` standard deviations."""
    outliers = compute_sigma_bounds(trips, "total_amount", sigmas).outliers(
        trips, "total_amount"
    )
    pickup = when(has_timestamps(), col(PICKUP)).alias(PICKUP)
    return (
        outliers.select(
            "trip_id", pickup, "trip_distance", "total_amount", "outlier_type"
        )
        .orderBy(desc("total_amount"), "trip_id")
        .limit(top_n)
    )


def trimming_passes(
    trips: DataFrame, sigmas: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Trim outliers until convergence or ``max_passes``, returning one row per pass."""
    return create_small_dataframe(
        trips.sparkSession,
        trim_outliers_iteratively(trips, "total_amount", sigmas, max_passes),
        "round_no int, trips bigint, mean_revenue double, std_revenue double, "
        "removed_high bigint, removed_low bigint",
    )


def revenue_by_segment(
    trips: DataFrame,
    segments: Mapping[float, str] = SEGMENTS,
    default_label: str = LOWEST_SEGMENT,
) -> DataFrame:
    """Return trip count, revenue and share of trips by value segment, highest revenue first."""
    segment_cases = [
        when(col("total_amount") >= lower_bound, segments[lower_bound])
        for lower_bound in sorted(segments, reverse=True)
    ]
    summary = summarise(
        trips,
        coalesce(*segment_cases, lit(default_label)).alias("revenue_segment"),
        trip_count=trip_count(),
        segment_revenue=revenue(),
        avg_revenue=mean_fare(),
    )
    with_shares = summary.withColumn("pct_of_trips", share_of_total("trip_count"))
    return with_shares.orderBy(desc("segment_revenue"))


def per_mile(trips: DataFrame) -> DataFrame:
    """Return fleet-wide revenue per mile and the per-trip mean, which weights short trips more."""
    return summarise(
        trips.where("trip_distance IS NOT NULL"),
        revenue_per_mile=_revenue_per_mile(),
        avg_revenue_per_mile=round_half_up(
            avg(try_divide("total_amount", "trip_distance"))
        ),
    )


def revenue_by_distance(
    trips: DataFrame, edges: Sequence[float] = DISTANCE_EDGES
) -> DataFrame:
    """Return trip count, revenue and revenue per mile by distance bucket, shortest first.

    Buckets are ``(lower, upper]`` intervals, and the first and last are unbounded. Unlike
    equal-width bins, they aren't distorted by a few extreme distances.
    """
    bucket_index_sql = " + ".join(f"int(trip_distance > {edge})" for edge in edges)
    buckets = summarise(
        trips.where("trip_distance IS NOT NULL"),
        expr(bucket_index_sql).alias("bucket"),
        trips=trip_count(),
        revenue=revenue(),
        avg_fare=mean_fare(),
        revenue_per_mile=_revenue_per_mile(),
    )
    sorted_edges = lit([float(edge) for edge in sorted(edges)])
    return buckets.select(
        get(sorted_edges, col("bucket") - 1).alias("above_miles"),
        get(sorted_edges, col("bucket")).alias("through_miles"),
        *buckets.columns[1:],
        share_of_total("trips").alias("pct_of_trips"),
    ).orderBy("above_miles")


def _revenue_per_mile() -> Column:
    return round_half_up(
        try_divide(revenue_cents(), decimals.sum_hundredths("trip_distance"))
    )
