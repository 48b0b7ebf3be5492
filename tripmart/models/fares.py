"""Linear regression of metered fares on distance and duration, with outlier detection."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmart.functions.labels import STANDARD_RATE
from tripmart.functions.trips import duration_minutes
from tripmart.sources.tables import create_small_dataframe

# Valid metered trips have values strictly between 0 and these bounds.
PLAUSIBLE_UPPER_BOUNDS = {"trip_distance": 100, "minutes": 180, "fare_amount": 1000}

# Distance and duration are treated as collinear when 1 - r^2 is at most this tolerance.
COLLINEARITY_TOLERANCE = 1e-12

ONE_CENT = 0.01


@dataclass(frozen=True)
class FareModel:
    """Fitted fare coefficients and the root mean squared error (RMSE) of the fit."""

    base: float
    per_mile: float
    per_minute: float
    rmse: float

    def expected_fare(self) -> Column:
        """Return the predicted fare for each row of ``metered_trips``."""
        miles = col("trip_distance")
        minutes = col("minutes")
        return self.base + self.per_mile * miles + self.per_minute * minutes


def metered_trips(trips: DataFrame) -> DataFrame:
    """Filter to standard-rate trips with plausible values and add their duration in ``minutes``."""
    range_checks = [
        f"{name} > 0 AND {name} < {bound}"
        for name, bound in PLAUSIBLE_UPPER_BOUNDS.items()
    ]
    standard_trips = trips.where(col("ratecodeid") == STANDARD_RATE)
    return standard_trips.withColumn("minutes", duration_minutes()).where(
        " AND ".join(range_checks)
    )


def fit_fare_model(metered: DataFrame) -> FareModel | None:
    """Fit least squares from single-pass means and covariances. Return None if no fit is unique."""
    moments = (
        metered.selectExpr("trip_distance AS x", "minutes AS y", "fare_amount AS z")
        .selectExpr(
            "min(x) < max(x) AND min(y) < max(y) AS both_vary",
            *(f"avg({a}) AS {a}" for a in "xyz"),
            *(
                f"covar_pop({a}, {b}) AS {a}{b}"
                for a, b in ("xx", "xy", "yy", "xz", "yz", "zz")
            ),
        )
        .first()
    )
    if not moments.both_vary:
        return None
    determinant = moments.xx * moments.yy - moments.xy**2
    if determinant <= COLLINEARITY_TOLERANCE * moments.xx * moments.yy:
        return None
    per_mile = (moments.xz * moments.yy - moments.yz * moments.xy) / determinant
    per_minute = (moments.yz * moments.xx - moments.xz * moments.xy) / determinant
    residual_variance = moments.zz - per_mile * moments.xz - per_minute * moments.yz
    intercept = moments.z - per_mile * moments.x - per_minute * moments.y
    return FareModel(
        intercept, per_mile, per_minute, math.sqrt(max(residual_variance, 0.0))
    )


def find_mischarged_trips(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return metered trips whose absolute residual exceeds both ``sigmas * rmse`` and one cent."""
    metered = metered_trips(trips)
    model = fit_fare_model(metered)
    if model is None:
        schema = "trip_id bigint, fare_amount double, expected_fare double, rmse double"
        return create_small_dataframe(trips.sparkSession, [], schema)
    expected = model.expected_fare()
    is_outlier = F.abs(col("fare_amount") - expected) > max(
        sigmas * model.rmse, ONE_CENT
    )
    return metered.where(is_outlier).select(
        "trip_id",
        "fare_amount",
        expected.alias("expected_fare"),
        lit(model.rmse).alias("rmse"),
    )
