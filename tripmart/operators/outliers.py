"""Outlier detection with the three-sigma rule, applied once or iteratively (sigma clipping)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, stddev_samp, when

from tripmart.workspace import checkpoint

HIGH_OUTLIER = "High Outlier"
LOW_OUTLIER = "Low Outlier"


@dataclass(frozen=True)
class OutlierBounds:
    """Inclusive bounds for non-outlier values. Unbounded by default."""

    low: float = -math.inf
    high: float = math.inf

    def outliers(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return out-of-bounds rows with their ``outlier_type``. Supports streaming DataFrames.

        The bounds are literals, so the filter is pushed down to the Parquet scan.
        """
        value = col(value_col)
        outlier_type = when(value > self.high, HIGH_OUTLIER).otherwise(LOW_OUTLIER)
        outliers_df = df.where((value > self.high) | (value < self.low))
        return outliers_df.withColumn("outlier_type", outlier_type)


def compute_sigma_bounds(
    df: DataFrame, value_col: str, sigmas: float = 3.0
) -> OutlierBounds:
    """Return mean +/- ``sigmas`` sample standard deviations; unbounded for fewer than 2 values."""
    mean, stddev, min_value, max_value = df.agg(
        avg(value_col), stddev_samp(value_col), F.min(value_col), F.max(value_col)
    ).first()
    if stddev is None:
        return OutlierBounds()
    if min_value == max_value:
        # Floating-point error can make the mean of a constant column differ from its value.
        return OutlierBounds(min_value, max_value)
    return OutlierBounds(mean - sigmas * stddev, mean + sigmas * stddev)


class TrimmingPass(NamedTuple):
    """Input statistics and counts of removed outliers for one trimming pass."""

    number: int
    values: int
    mean: float
    deviation: float
    removed_high: int
    removed_low: int


class _SummaryStats(NamedTuple):
    inside: int
    above: int
    below: int
    mean: float | None
    deviation: float


def trim_outliers_iteratively(
    df: DataFrame, value_col: str, sigmas: float = 3.0, max_passes: int = 20
) -> list[TrimmingPass]:
    """Remove outliers and recompute the bounds until a pass removes nothing, up to ``max_passes``.

    The input is scanned once to count each distinct value. The values left after a pass always form
    a range, so each pass is one aggregation over those counts and the lineage doesn't grow.
    """
    counts = checkpoint(df.groupBy(col(value_col).alias("value")).count().dropna())
    mode = counts.agg(max_by("value", "count")).first()[0]
    if mode is None:
        return []

    passes: list[TrimmingPass] = []
    bounds = OutlierBounds()
    before = _compute_summary_stats(counts, bounds, mode)
    while before.inside >= 2 and len(passes) < max_passes:
        mean = before.mean
        margin = sigmas * before.deviation
        bounds = OutlierBounds(
            max(bounds.low, mean - margin), min(bounds.high, mean + margin)
        )
        after = _compute_summary_stats(counts, bounds, mode)
        removed = (after.above - before.above, after.below - before.below)
        passes.append(
            TrimmingPass(
                len(passes) + 1, before.inside, mean, before.deviation, *removed
            )
        )
        if not any(removed):
            break
        before = after
    return passes


def _compute_summary_stats(
    counts: DataFrame, bounds: OutlierBounds, shift: float
) -> _SummaryStats:
    """Summarise in-bounds values, using a ``shift`` near their mean for numerical stability."""
    value, frequency = col("value"), col("count")
    in_bounds = value.between(bounds.low, bounds.high)

    def weighted_sum(condition: Column, term: Column | int = 1) -> Column:
        return F.sum(when(condition, frequency * term).otherwise(0))

    n, num_above, num_below, delta_sum, delta_sq_sum, min_value, max_value = counts.agg(
        weighted_sum(in_bounds),
        weighted_sum(value > bounds.high),
        weighted_sum(value < bounds.low),
        weighted_sum(in_bounds, value - shift),
        weighted_sum(in_bounds, (value - shift) ** 2),
        F.min(when(in_bounds, value)),
        F.max(when(in_bounds, value)),
    ).first()
    if min_value == max_value:
        return _SummaryStats(n, num_above, num_below, min_value, 0.0)
    if not min_value <= shift <= max_value:
        # The shift value was trimmed; recentre to avoid catastrophic cancellation in the variance.
        return _compute_summary_stats(
            counts, bounds, min(max(shift + delta_sum / n, min_value), max_value)
        )
    variance = max(delta_sq_sum - delta_sum * delta_sum / n, 0.0) / (n - 1)
    return _SummaryStats(
        n, num_above, num_below, shift + delta_sum / n, math.sqrt(variance)
    )
