"""Exact distributed quantiles for datasets of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here they stay
distributed across the cluster, and only the values adjacent to the target rank are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from tripmart.operators.numbering import with_running_total


def rank_values(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct values with their frequency (``copies``) and rank range.

    Nulls keep their row but are excluded from ranking. Aggregate the result with ``quantile``;
    other statistics can be computed in the same aggregation by weighting with ``copies``.
    """
    counts = df.groupBy(*by, value_col).agg(count("*").alias("copies"))
    rank_weight = when(col(value_col).isNull(), 0).otherwise(col("copies"))
    return with_running_total(counts, [value_col], rank_weight, by)


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ``rank_values`` output into the linearly interpolated value at position p*(n-1)."""
    if not 0 <= probability <= 1:
        raise ValueError(f"probability must lie in 0..1, not {probability}")

    def value_at_rank(rounding_fn: str) -> Column:
        rank = f"{rounding_fn}({probability}D * (weight_total - 1))"
        return expr(f"max(IF(weight_before <= {rank}, {value_col}, NULL))")

    lower = value_at_rank("floor")
    upper = value_at_rank("ceil")
    fraction = expr(f"{probability}D * (max(weight_total) - 1) % 1")
    return lower + (upper - lower) * fraction
