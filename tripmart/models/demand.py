"""Hourly trip forecasting based on the weekly seasonality of recent demand."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tripmart.functions.clock import at_hour
from tripmart.functions.measures import trip_count
from tripmart.functions.trips import has_timestamps, pickup_date, pickup_hour
from tripmart.operators.reshape import summarise
from tripmart.workspace import checkpoint

# Half-life of the exponential decay weights. A weekday's latest observation carries about a quarter
# of the weight, so it can't determine the median alone, while the latest three together can.
HALF_LIFE_DAYS = 18


def forecast_hourly_demand(
    trips: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Return actual and forecast trips per hour for ``days`` days from ``start_date``.

    The forecast is the recency-weighted median for the same hour and weekday, over days before
    ``start_date`` that have trips. It tracks level shifts but is robust to outages, clock errors
    and record spikes. Weekdays missing from the history fall back to the hour's mean across the
    other weekdays. Trips are scanned once; all later steps use hourly aggregates.
    """
    counts = summarise(
        trips.where(has_timestamps()),
        pickup_date().alias("day"),
        pickup_hour(),
        trips=trip_count(),
    )
    hourly = checkpoint(counts).withColumn("weekday", dayofweek("day"))
    pattern = _weekly_pattern(hourly.where(col("day") < start_date))
    fallback = summarise(pattern, "pick_hour", on_any_day=avg("on_weekday"))

    horizon = trips.sparkSession.range(24 * days, numPartitions=1).select(
        date_add(lit(start_date), expr("int(id DIV 24)")).alias("day"),
        expr("int(id % 24)").alias("pick_hour"),
    )
    return (
        horizon.withColumn("weekday", dayofweek("day"))
        .join(hourly, ["day", "weekday", "pick_hour"], "left")
        .join(pattern, ["weekday", "pick_hour"], "left")
        .join(fallback, "pick_hour", "left")
        .select(
            at_hour(col("day"), col("pick_hour")).alias("hour_start"),
            zeroifnull("trips").alias("actual_trips"),
            coalesce("on_weekday", "on_any_day", lit(0.0)).alias("forecast_trips"),
        )
        .orderBy("hour_start")
    )


def _weekly_pattern(history: DataFrame) -> DataFrame:
    """Compute the weighted median trip count, ``on_weekday``, per hour of each observed weekday."""
    age_days = datediff(F.max("day").over(Window.partitionBy("weekday")), "day")
    days = history.select("day", "weekday").distinct()
    hourly = (
        days.withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
        .withColumn("pick_hour", explode(sequence(lit(0), lit(23))))
        .join(history, ["day", "weekday", "pick_hour"], "left")
        .fillna(0, "trips")
    )
    window = Window.partitionBy("weekday", "pick_hour")
    weight_sum = F.sum("weight")
    cdf = hourly.withColumn(
        "share", weight_sum.over(window.orderBy("trips")) / weight_sum.over(window)
    )
    median = F.min(when(col("share") >= 0.5, col("trips"))).cast("double")
    return summarise(cdf, "weekday", "pick_hour", on_weekday=median)
