"""Daily, weekly and monthly revenue trends.

Window partitions hold at most one row per date, so their size is bounded by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month, trunc, year, zeroifnull

from tripmart.functions.decimals import mean, round_half_up, total
from tripmart.functions.measures import mean_fare, revenue, revenue_cents, trip_count
from tripmart.functions.trips import has_timestamps, pickup_date
from tripmart.operators.reshape import summarise
from tripmart.operators.trends import Timeline
from tripmart.schema import PICKUP


def moving_averages(trips: DataFrame, calendar: bool = False) -> DataFrame:
    """Return daily revenue with 7-day and 30-day moving averages.

    Windows span calendar days if ``calendar`` is true, otherwise only days with trips.
    """
    daily = summarise(
        trips.where(has_timestamps()),
        pickup_date().alias("trip_date"),
        trips=trip_count(),
        cents=F.round(revenue_cents()),
    )
    timeline = Timeline("trip_date", calendar=calendar)
    return daily.select(
        "trip_date",
        "trips",
        (col("cents") / 100).alias("daily_revenue"),
        round_half_up(timeline.trailing_mean("cents", 7) / 100).alias(
            "moving_avg_7days"
        ),
        round_half_up(timeline.trailing_mean("cents", 30) / 100).alias(
            "moving_avg_30days"
        ),
    ).orderBy("trip_date")


def daily_growth(
    trips: DataFrame, latest: int = 30, calendar: bool = False
) -> DataFrame:
    """Return 1-day and 7-day revenue growth for the ``latest`` days with trips.

    Lags count calendar days if ``calendar`` is true, otherwise only days with trips.
    """
    daily = summarise(
        trips.where(has_timestamps()),
        pickup_date().alias("trip_date"),
        cents=revenue_cents(),
    )
    timeline = Timeline("trip_date", calendar=calendar)
    with_growth = daily.select(
        "trip_date",
        (col("cents") / 100).alias("revenue"),
        (timeline.earlier("cents") / 100).alias("prev_day_revenue"),
        timeline.growth("cents", 1).alias("day_over_day_growth_pct"),
        timeline.growth("cents", 7).alias("week_over_week_growth_pct"),
    )
    return with_growth.orderBy(desc("trip_date")).limit(latest)


def weekly_changes(trips: DataFrame) -> DataFrame:
    """Compare weekly trip count and revenue to the previous week with trips.

    Weeks start on Monday and are sorted newest first.
    """
    weekly = summarise(
        trips.where(has_timestamps()),
        trunc(pickup_date(), "week").alias("week_start"),
        trips=trip_count(),
        cents=F.round(revenue_cents()),
    )
    timeline = Timeline("week_start")
    return weekly.select(
        "week_start",
        "trips",
        (col("cents") / 100).alias("revenue"),
        timeline.earlier("trips").alias("prev_week_trips"),
        (timeline.earlier("cents") / 100).alias("prev_week_revenue"),
        timeline.growth("trips").alias("trips_wow_change_pct"),
        timeline.growth("cents").alias("revenue_wow_change_pct"),
    ).orderBy(desc("week_start"))


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue, tips and distance by year and month."""
    return summarise(
        trips.where(has_timestamps()),
        year(PICKUP).alias("pick_year"),
        month(PICKUP).alias("pick_month"),
        trips=trip_count(),
        revenue=revenue(),
        avg_trip_value=mean_fare(),
        total_tips=total("tip_amount"),
        avg_distance=mean("trip_distance"),
    ).orderBy("pick_year", "pick_month")


def vendor_trends(trips: DataFrame) -> DataFrame:
    """Return each vendor's daily revenue, moving averages and growth over calendar days.

    Days without trips count as zero revenue.
    """
    daily = summarise(
        trips.where(has_timestamps()),
        "vendorid",
        pickup_date().alias("trip_date"),
        cents=zeroifnull(revenue_cents()),
    )
    timeline = Timeline("trip_date", by=["vendorid"], calendar=True)
    return daily.select(
        "vendorid",
        "trip_date",
        round_half_up(col("cents") / 100).alias("revenue"),
        round_half_up(timeline.trailing_mean("cents", 7) / 100).alias("avg_7_days"),
        round_half_up(timeline.trailing_mean("cents", 30) / 100).alias("avg_30_days"),
        timeline.growth("cents", 1).alias("day_growth_pct"),
        timeline.growth("cents", 7).alias("week_growth_pct"),
    )
