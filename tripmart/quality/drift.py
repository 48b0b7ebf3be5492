"""Distribution drift detection for vendor deliveries against a historical baseline.

Catches errors that pass row-level range checks, such as a vendor sending kilometres for miles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    expr,
    sqrt,
    to_date,
    zip_with,
)

from tripmart.functions.trips import duration_minutes
from tripmart.operators.reshape import summarise

MEASURES = ("trip_distance", "duration_minutes", "fare_amount", "total_amount")

# Values (in miles, minutes or dollars) at which the cumulative distributions are compared.
BIN_EDGES = (0, 0.5, 1, 1.5, 2, 3, 5, 7, 10, 15, 20, 30, 50, 100)

# Divided by sqrt(n), this gives the Kolmogorov-Smirnov critical value at alpha = 0.001.
KS_CRITICAL_COEFFICIENT = 1.95

# Tolerance for normal day-to-day variation, e.g. between a Sunday and a weekday.
MIN_DRIFT_THRESHOLD = 0.1


def delivery_drift(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute drift from the historical trips per arrival date, vendor and measure.

    ``shift`` is the largest absolute difference in the null rate or in the empirical CDF at any of
    the ``BIN_EDGES``: a Kolmogorov-Smirnov distance computed from counts, without sorting.
    ``has_drifted`` is true when the shift exceeds normal daily variation plus sampling error.
    """
    # Safe to broadcast: one row per measure, regardless of the size of the history.
    baseline = broadcast(
        _distributions(trips).select("measure", col("shares").alias("usual"))
    )
    deliveries = _distributions(
        feed, to_date("arrived_at").alias("arrival_date"), "vendorid"
    )
    shift = array_max(
        zip_with(
            "shares", "usual", lambda observed, expected: F.abs(observed - expected)
        )
    )
    threshold = MIN_DRIFT_THRESHOLD + KS_CRITICAL_COEFFICIENT / sqrt("records")
    return deliveries.join(baseline, "measure", "left").select(
        "arrival_date",
        "vendorid",
        "measure",
        "records",
        shift.alias("shift"),
        (shift > threshold).alias("has_drifted"),
    )


def _distributions(df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Return the record count and value distribution per group and ``measure``.

    ``shares`` holds the null rate followed by the cumulative share at each bin edge.
    """
    with_duration = df.withColumn("duration_minutes", duration_minutes())
    unpivoted = with_duration.unpivot(
        list(group_by), list(MEASURES), "measure", "value"
    )
    conditions = ["value IS NULL", *(f"value <= {edge}" for edge in BIN_EDGES)]
    shares_sql = ", ".join(
        f"count_if({condition}) / count(*)" for condition in conditions
    )
    group_keys = [name for name in unpivoted.columns if name != "value"]
    return summarise(
        unpivoted, *group_keys, records=count("*"), shares=expr(f"array({shares_sql})")
    )
