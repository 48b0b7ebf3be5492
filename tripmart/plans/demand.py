"""Demand reports by pickup time, trip duration and passenger count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from tripmart.functions.clock import at_hour, weekday_name
from tripmart.functions.decimals import mean, share_of_total
from tripmart.functions.measures import mean_fare, revenue, trip_count
from tripmart.functions.trips import (
    duration_minutes,
    has_timestamps,
    pickup_date,
    pickup_hour,
)
from tripmart.operators.numbering import with_running_total
from tripmart.operators.quantiles import quantile, rank_values
from tripmart.operators.reshape import metric_rows, summarise
from tripmart.schema import DROPOFF, PICKUP
from tripmart.workspace import materialize


def by_hour_of_day(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and trip share per hour of day, busiest first."""
    hourly = summarise(
        trips.where(has_timestamps()),
        pickup_hour(),
        trips=trip_count(),
        revenue=revenue(),
        avg_fare=mean_fare(),
    )
    shares = hourly.withColumn("pct_of_total_trips", share_of_total("trips"))
    return shares.orderBy(desc("trips"), "pick_hour")


def by_weekday(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and mean fare per day of week, from Sunday to Saturday."""
    summary = summarise(
        trips.where(has_timestamps()),
        dayofweek(PICKUP).alias("weekday"),
        trips=trip_count(),
        revenue=revenue(),
        avg_fare=mean_fare(),
    )
    day_name = weekday_name("weekday").alias("day_of_week")
    return summary.orderBy("weekday").select(day_name, "trips", "revenue", "avg_fare")


def by_clock_hour(trips: DataFrame) -> DataFrame:
    """Count trips per ``hour_start``, omitting hours with no trips."""
    hourly = summarise(
        trips.where(has_timestamps()),
        pickup_date().alias("day"),
        pickup_hour(),
        trips=trip_count(),
    )
    return hourly.select(
        at_hour(col("day"), col("pick_hour")).alias("hour_start"), "trips"
    )


def volume_metrics(trips: DataFrame) -> DataFrame:
    """Return the peak hour of day (earliest on ties) and the mean trip count per hour of day."""
    hourly = summarise(trips.where(has_timestamps()), pickup_hour(), trips=trip_count())
    peak_hour = max_by("pick_hour", struct("trips", -col("pick_hour")))
    metrics = [
        ("Peak Hour", F.max("trips"), peak_hour),
        ("Average Trips per Hour", mean("trips"), None),
    ]
    return metric_rows(hourly, ("metric", "value", "detail"), metrics)


def duration_stats(trips: DataFrame) -> DataFrame:
    """Return the mean, exact median, 95th percentile and maximum duration per hour of day.

    Trips with a non-positive duration are counted separately and excluded from the statistics.
    """
    valid_minutes = when(duration_minutes() > 0, duration_minutes()).alias("minutes")
    durations = trips.where(has_timestamps()).select(pickup_hour(), valid_minutes)
    frequency = col("copies")
    valid_count = F.max("weight_total")
    return summarise(
        rank_values(durations, "minutes", by=["pick_hour"]),
        "pick_hour",
        trips=F.sum(frequency),
        nonpositive_trips=F.sum(frequency) - valid_count,
        avg_minutes=try_divide(F.sum(col("minutes") * frequency), valid_count),
        median_minutes=quantile("minutes", 0.5),
        p95_minutes=quantile("minutes", 0.95),
        max_minutes=F.max("minutes"),
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips (the required fleet size) for each date with an active trip.

    A sweep line avoids a self-join: pickups count +1, dropoffs count -1, and the running total is
    the concurrency. A zero-delta event at each midnight carries active trips over from the previous
    day. Trips with a non-positive duration are excluded.
    """
    events_sql = f"stack(2, {PICKUP}, 1, {DROPOFF}, -1) AS (time, step)"
    events = trips.where(col(DROPOFF) > col(PICKUP)).selectExpr(events_sql)
    deltas = materialize(summarise(events, "time", change=F.sum("step")))
    day = unix_date(to_date("time"))
    days = deltas.agg(sequence(F.min(day), F.max(day)).alias("all")).select(
        explode("all")
    )
    midnight_events = days.select(
        date_from_unix_date("col").cast("timestamp_ntz"), lit(0)
    )
    # Sort each midnight event after any pickups and dropoffs with the same timestamp.
    order_by = ["time", col("change") == 0]
    running_totals = with_running_total(
        deltas.union(midnight_events), order_by, col("change")
    )
    concurrency = col("weight_before") + col("change")
    return summarise(
        running_totals.where(concurrency > 0),
        to_date("time").alias("trip_date"),
        peak_trips=F.max(concurrency),
        first_reached_at=min_by("time", struct(-concurrency, "time")),
    )


def averages_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Return mean distance, fare and tip per passenger count, excluding null distances."""
    return summarise(
        trips.where("passenger_count IS NOT NULL AND trip_distance IS NOT NULL"),
        "passenger_count",
        trips=trip_count(),
        avg_distance=mean("trip_distance"),
        avg_fare=mean_fare(),
        avg_tip=mean("tip_amount"),
    ).orderBy("passenger_count")


def shares_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and trip share per passenger count."""
    summary = summarise(
        trips.where("passenger_count IS NOT NULL"),
        "passenger_count",
        trips=trip_count(),
        revenue=revenue(),
        avg_fare=mean_fare(),
    )
    return summary.withColumn("trip_share_pct", share_of_total("trips")).orderBy(
        "passenger_count"
    )
