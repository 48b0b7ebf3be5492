"""Discretization of numeric values into a fixed number of bins."""

from collections.abc import Sequence
from dataclasses import dataclass
from json import dumps

from pyspark.sql import Column
from pyspark.sql.functions import asinh, coalesce, from_json, lit, width_bucket


@dataclass(frozen=True, eq=False)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``, plus underflow, overflow and null bins.

    Invalid values therefore need no cleaning, and model size is independent of the data.
    """

    value: Column
    low: float
    high: float
    count: int

    @property
    def size(self) -> int:
        """The total number of bins, including underflow, overflow and null."""
        return self.count + 3

    def number(self) -> Column:
        """Return each row's bin index, from 0 to ``size - 1``."""
        bin_idx = width_bucket(self.value, lit(self.low), lit(self.high), self.count)
        return coalesce(bin_idx, lit(self.size - 1)).cast("int")


def integers(value: Column, low: int, high: int) -> Bins:
    """Create one bin per integer from ``low`` to ``high``, inclusive."""
    return Bins(value, low - 0.5, high + 0.5, high - low + 1)


def log_bins(value: Column, max_log: float, num_bins: int) -> Bins:
    """Create log-scale (asinh) bins from 0 to approximately ``exp(max_log) / 2``."""
    return Bins(asinh(value), 0, max_log, num_bins)


def lookup_by_index(values: Sequence[float], index: Column) -> Column:
    """Look up ``values[index]`` per row. The list is embedded in the plan as a single literal."""
    return from_json(lit(dumps(list(values))), "array<double>")[index]
