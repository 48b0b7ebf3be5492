"""Aggregate business measures shared by reports, checks and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if

from tripmart.functions.decimals import (
    sum_hundredths,
    mean,
    percent,
    round_half_up,
    total,
)
from tripmart.functions.labels import DISPUTE
from tripmart.functions.trips import tip_percentage


def trip_count() -> Column:
    """Return the number of trips."""
    return count("*")


def revenue() -> Column:
    """Return the total amount paid, net of refunds."""
    return total("total_amount")


def revenue_cents() -> Column:
    """Return exact, unrounded revenue in cents, for ratios and comparisons."""
    return sum_hundredths("total_amount")


def mean_fare() -> Column:
    """Return the mean amount paid, including tips, tolls and taxes."""
    return mean("total_amount")


def mean_tip_percentage() -> Column:
    """Return the mean of per-trip tip percentages, not weighted by fare."""
    return round_half_up(avg(tip_percentage()))


def tip_rate() -> Column:
    """Return the percentage of trips with a tip."""
    return percent(count_if(col("tip_amount") > 0), trip_count())


def dispute_count() -> Column:
    """Return the number of disputed trips."""
    return count_if(col("payment_type") == DISPUTE)


def dispute_rate() -> Column:
    """Return disputes as a percentage of all trips, including those with a null payment code."""
    return percent(dispute_count(), trip_count())
