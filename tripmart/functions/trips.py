"""Derived trip columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, to_date, trunc

from tripmart.functions.clock import seconds_between_sql
from tripmart.schema import DROPOFF, PICKUP

DURATION_MINUTES_SQL = f"({seconds_between_sql(PICKUP, DROPOFF)} / 60)"
TIP_PERCENTAGE_SQL = "try_divide(100 * tip_amount, fare_amount)"


def has_timestamps() -> Column:
    """Return whether a trip has both timestamps, as required to join the datetime dimension."""
    return col(PICKUP).isNotNull() & col(DROPOFF).isNotNull()


def pickup_date() -> Column:
    """Return the pickup date."""
    return to_date(PICKUP)


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return trunc(pickup_date(), "month")


def pickup_hour() -> Column:
    """Return the pickup hour of day as ``pick_hour``."""
    return hour(PICKUP).alias("pick_hour")


def duration_minutes() -> Column:
    """Return the trip duration in fractional minutes, negative if dropoff precedes pickup."""
    return expr(DURATION_MINUTES_SQL)


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare, or null if the fare is 0."""
    return expr(TIP_PERCENTAGE_SQL)
