"""Correlations and histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit

from tripmart.functions.decimals import round_half_up


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for Pearson's r over non-null pairs; null if either column is constant.

    On a constant column, Spark's ``corr`` divides by zero, or returns noise if floating-point error
    leaves a tiny variance. Constant columns are therefore detected by comparing min and max.
    """

    def has_variance_sql(value_col: str, other_col: str) -> str:
        paired_value = f"IF({other_col} IS NULL, NULL, {value_col})"
        return f"min({paired_value}) < max({paired_value})"

    denominator = f"sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x}))"
    coefficient = f"try_divide(regr_sxy({y}, {x}), {denominator})"
    return expr(
        f"IF({has_variance_sql(x, y)} AND {has_variance_sql(y, x)}, {coefficient}, NULL)"
    )


def histogram(rows: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Return ``bin``, its edges and ``count`` for equal-width bins between the min and max.

    Empty bins are included and the last bin includes its upper edge. The result is empty if there
    are no non-null values.
    """
    values = rows.select(value_col).dropna()
    low, high = values.agg(F.min(value_col), F.max(value_col)).first()
    all_bins = rows.sparkSession.range(1, bins + 1, numPartitions=1)
    if low is None:
        all_bins, low, high = all_bins.limit(0), 0.0, 0.0
    value_range = high - low

    index = (
        floor(bins * (col(value_col) - low) / value_range) if value_range else lit(0)
    )
    binned = values.select(
        least(index + 1, lit(bins)).alias("bin"), lit(1).alias("count")
    )
    bin_number = col("bin")
    return (
        binned.union(all_bins.select("id", lit(0)))
        .groupBy(bin_number.cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
        .select(
            "bin",
            round_half_up(low + (bin_number - 1) * value_range / bins, 6).alias(
                "lower_edge"
            ),
            round_half_up(low + bin_number * value_range / bins, 6).alias("upper_edge"),
            "count",
        )
    )
