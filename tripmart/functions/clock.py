"""Time-zone-independent date and timestamp arithmetic.

``date_trunc``, ``timestampdiff`` and casts interpret TIMESTAMP_NTZ values in the session time zone,
which shifts times that fall in a daylight saving gap. These helpers never use a time zone.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, make_dt_interval, unix_date

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
SECONDS_PER_DAY = 86_400

# Ordered to match Spark's dayofweek, which is 1-based.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Maps each calendar attribute to the SQL function that extracts it.
CALENDAR_PARTS = {
    "hour": "hour",
    "day": "dayofmonth",
    "month": "month",
    "year": "year",
    "weekday": "dayofweek",
}


def seconds_between_sql(start: str, end: str) -> str:
    """Return SQL for the seconds from ``start`` to ``end``, including fractional seconds."""
    return f"({_microseconds_between_sql(start, end)} / 1e6)"


def calendar_attributes_sql(timestamp: str, prefix: str) -> list[str]:
    """Return SQL for hour, day, month, year and weekday, aliased as ``<prefix>_hour`` etc."""
    return [
        f"{func}({timestamp}) AS {prefix}_{name}"
        for name, func in CALENDAR_PARTS.items()
    ]


def weekday_name(day_of_week: str) -> Column:
    """Return the English name for a day-of-week number, where 1 is Sunday."""
    # Avoid element_at: on a constant array, it returns the last element for a null index.
    return get(lit(list(WEEKDAYS)), col(day_of_week) - 1)


def day_number(day: date) -> int:
    """Return the days since the Unix epoch, matching Spark's ``unix_date``."""
    return (day - date(1970, 1, 1)).days


def is_in_dates(day: Column, dates: Collection[date | None]) -> Column:
    """Return whether ``day`` is in ``dates``, where None matches null.

    Dates are passed as epoch days because Java date conversion corrupts the very early years that
    faulty clocks produce.
    """
    epoch_days = [day_number(value) for value in dates if value is not None]
    is_match = unix_date(day).isin(epoch_days)
    return is_match | day.isNull() if None in dates else is_match


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def plus_seconds_sql(timestamp: str, seconds: str) -> str:
    """Return SQL that adds an integer number of ``seconds`` to ``timestamp``."""
    return f"({timestamp} + INTERVAL '1' SECOND * ({seconds}))"


def _microseconds_between_sql(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"
