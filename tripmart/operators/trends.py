"""Moving averages and period-over-period comparisons."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lit, unix_date

from tripmart.functions.decimals import growth


@dataclass(frozen=True)
class Timeline:
    """Window functions over a time series with one row per date and ``by`` group.

    Aggregate first: each window partition is sorted in one task, and a daily grain keeps it small.

    By default a period is one row, so missing dates are skipped. With ``calendar=True`` a period
    is one day, and missing dates count as 0.
    """

    date: str
    by: Sequence[str] = ()
    calendar: bool = False

    def earlier(self, value_col: str, periods: int = 1) -> Column:
        """Return ``value_col`` lagged by ``periods``."""
        if self.calendar:
            return coalesce(
                F.sum(value_col).over(self._days(-periods, -periods)), lit(0)
            )
        return lag(value_col, periods).over(self._rows())

    def growth(self, value_col: str, periods: int = 1) -> Column:
        """Return the percent change over ``periods``; null if the lagged value is 0 or missing."""
        return growth(col(value_col), self.earlier(value_col, periods))

    def trailing_mean(self, value_col: str, window_size: int) -> Column:
        """Return the unrounded mean of the current and previous ``window_size - 1`` periods."""
        if self.calendar:
            return F.sum(value_col).over(self._days(1 - window_size, 0)) / window_size
        return avg(value_col).over(self._rows().rowsBetween(1 - window_size, 0))

    def _rows(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(self.date)

    def _days(self, start: int, end: int) -> WindowSpec:
        day_window = Window.partitionBy(*self.by).orderBy(unix_date(self.date))
        return day_window.rangeBetween(start, end)
