"""Decimal-exact sums and rounding for amounts that are stored as doubles.

Summing dollar amounts as doubles accumulates floating-point error that depends on row order.
Casting each value to DECIMAL is exact but several times slower. Instead, each value is split into
whole hundredths and a remainder in units of 1e-8. Both parts are integers, which doubles add
without error up to 2**53, so a total is exact to the cent up to 90 trillion dollars.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide


def exact_sum_sql(value: str, weight: str | None = None) -> str:
    """Return SQL for the exact sum of an expression with at most six decimal places."""
    weight_factor = f" * {weight}" if weight else ""
    rounded = f"rint({value})"
    remainder = f"rint(({value} - {rounded}) * 1e6)"
    return f"(sum({rounded}{weight_factor}) + sum({remainder}{weight_factor}) / 1e6)"


def hundredths_sql(value: str, weight: str | None = None) -> str:
    """Return SQL for the exact sum of ``value`` in hundredths, weighted by ``weight`` if given."""
    return exact_sum_sql(f"({value}) * 100", weight)


def total_sql(value: str) -> str:
    """Return SQL for the sum of ``value``, rounded half away from zero to two decimals."""
    return f"round({hundredths_sql(value)}) / 100"


def mean_sql(value: str) -> str:
    """Return SQL for the mean of ``value``, rounded half away from zero to two decimals."""
    return f"round(try_divide({hundredths_sql(value)}, count({value}))) / 100"


def sum_hundredths(value: str, weight: str | None = None) -> Column:
    """Aggregate: the exact sum of a column or SQL expression in hundredths; null without values."""
    return expr(hundredths_sql(value, weight))


def merged(partial_hundredths: str) -> Column:
    """Aggregate: the exact total of partial sums produced by ``sum_hundredths``."""
    return expr(exact_sum_sql(partial_hundredths))


def from_hundredths(value: Column | str) -> Column:
    """Convert exact hundredths to an amount, rounded half away from zero to two decimals."""
    return F.round(value) / 100


def total(value: str) -> Column:
    """Aggregate: the sum, rounded to two decimals."""
    return expr(total_sql(value))


def mean(value: str) -> Column:
    """Aggregate: the mean of the non-null values, rounded to two decimals."""
    return expr(mean_sql(value))


def round_half_up(value: Column | str, decimals: int = 2) -> Column:
    """Round a computed double, with ties rounded away from zero.

    The first rounding removes floating-point error, which could push an exact tie either way.
    """
    return F.round(F.round(value, decimals + 8), decimals)


def percent(numerator: Column, denominator: Column | str) -> Column:
    """Return a ratio as a percentage rounded to two decimals, or null if ``denominator`` is 0."""
    return round_half_up(try_divide(numerator * 100.0, denominator))


def growth(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(current - previous, previous)


def share_of_total(measure: str) -> Column:
    """Return each row's percentage of the column total.

    Uses an unpartitioned window, so apply it only to small, aggregated results.
    """
    return percent(col(measure), F.sum(measure).over(Window.partitionBy()))
