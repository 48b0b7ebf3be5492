"""Anomaly scoring based on histograms of historical trips.

Each record is scored on several features, most of them conditioned on a context. For example, its
fare is compared with the fares of trips of similar distance. A feature's surprisal is the log ratio
of the most frequent bin's count to that of the record's bin, and the anomaly score is the sum of
the surprisals. This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012),
with conditional histograms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    dayofweek,
    desc,
    element_at,
    expr,
    hour,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tripmart.functions import geo
from tripmart.functions.trips import duration_minutes
from tripmart.models.bands import Bins, integers, lookup_by_index, log_bins
from tripmart.operators.numbering import with_row_number
from tripmart.schema import CHARGES, DROPOFF_POINT, PICKUP, PICKUP_POINT

# A record raises an alert if its score exceeds this quantile of the historical trip scores.
ALERT_QUANTILE = 0.99

PLACE_CELLS_PER_DEGREE = 20


@dataclass(frozen=True, eq=False)
class AnomalyFeature:
    """A binned ``value`` whose distribution is optionally conditioned on a binned ``context``."""

    value: Bins
    context: Bins | None = None

    @property
    def shape(self) -> tuple[int, int]:
        """The histogram shape as (context bins, value bins)."""
        return self.context.size if self.context else 1, self.value.size

    def place(self) -> Column:
        """Return each record's index in the flattened context-by-value histogram."""
        if self.context is None:
            return self.value.number()
        return self.context.number() * self.value.size + self.value.number()


def _anomaly_features() -> dict[str, AnomalyFeature]:
    distance_bins = log_bins(col("trip_distance"), 5.5, 16)
    is_in_area = geo.in_service_area(*PICKUP_POINT) & geo.in_service_area(
        *DROPOFF_POINT
    )
    direct_miles = when(
        is_in_area, geo.straight_line_miles(PICKUP_POINT, DROPOFF_POINT)
    )
    total_discrepancy = F.abs(expr(f"total_amount - ({' + '.join(CHARGES)})"))
    weekday_bins = integers(dayofweek(PICKUP), 1, 7)
    return {
        "time_of_week": AnomalyFeature(integers(hour(PICKUP), 0, 23), weekday_bins),
        "pickup_place": AnomalyFeature(_location_bins(PICKUP_POINT)),
        "dropoff_place": AnomalyFeature(_location_bins(DROPOFF_POINT)),
        "distance_for_route": AnomalyFeature(
            distance_bins, log_bins(direct_miles, 5.5, 16)
        ),
        "duration_for_distance": AnomalyFeature(
            log_bins(duration_minutes(), 6.5, 16), distance_bins
        ),
        "fare_for_distance": AnomalyFeature(
            log_bins(col("fare_amount"), 7, 28), distance_bins
        ),
        "tip_for_payment": AnomalyFeature(
            log_bins(col("tip_amount"), 6, 6), integers(col("payment_type"), 1, 6)
        ),
        "total_for_charges": AnomalyFeature(log_bins(total_discrepancy * 10, 8, 8)),
        "party_size": AnomalyFeature(integers(col("passenger_count"), 1, 6)),
    }


def _location_bins(point: tuple[str, str]) -> Bins:
    """Create one bin per service area grid cell, plus border bins for points outside the area."""
    lat_bins, lon_bins = (
        Bins(col(axis), low, high, round((high - low) * PLACE_CELLS_PER_DEGREE))
        for axis, (low, high) in zip(
            point, (geo.SERVICE_LATITUDES, geo.SERVICE_LONGITUDES)
        )
    )
    cell_index = lat_bins.number() * lon_bins.size + lon_bins.number()
    return integers(cell_index, 0, lat_bins.size * lon_bins.size - 1)


@dataclass(frozen=True)
class AnomalyModel:
    """Surprisal scores for every histogram bin, keyed by feature name."""

    surprises: Mapping[str, Sequence[float]]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``main_reason``, the top contributing feature."""
        features = _anomaly_features()
        scores = [
            lookup_by_index(table, features[name].place())
            for name, table in self.surprises.items()
        ]
        scored = df.withColumn("surprises", array(*scores))
        total_score = expr(" + ".join(f"surprises[{i}]" for i in range(len(scores))))
        top_feature_pos = array_position("surprises", array_max("surprises")).cast(
            "int"
        )
        return scored.select(
            *df.columns,
            total_score.alias("anomaly_score"),
            element_at(lit(list(self.surprises)), top_feature_pos).alias("main_reason"),
        )


def fit_anomaly_model(trips: DataFrame) -> AnomalyModel:
    """Fit all histograms in one pass. At most one row per bin is collected to the driver."""
    features = _anomaly_features()
    histograms = [np.zeros(feature.shape) for feature in features.values()]
    indices = posexplode(array(*(feature.place() for feature in features.values())))
    for feature_idx, bin_idx, count in (
        trips.select(indices).groupBy("pos", "col").count().collect()
    ):
        histograms[feature_idx].flat[bin_idx] = count
    return AnomalyModel(
        {name: _surprisal_scores(hist) for name, hist in zip(features, histograms)}
    )


def _surprisal_scores(counts: np.ndarray) -> list[float]:
    """Compute each bin's surprisal relative to its context's modal bin, with add-one smoothing."""
    max_counts = counts.max(axis=1, keepdims=True)
    return np.log((max_counts + 1) / (counts + 1)).round(3).ravel().tolist()


def rank_anomalies(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Score distinct feed records against historical trips, rank them and flag alerts."""
    model = fit_anomaly_model(trips)
    threshold = (
        model.score(trips)
        .agg(percentile_approx("anomaly_score", ALERT_QUANTILE))
        .first()[0]
    )
    scored = model.score(feed).select(
        "record_id", "arrived_at", "vendorid", "anomaly_score", "main_reason"
    )
    ranked = with_row_number(
        scored.distinct(), [desc("anomaly_score"), "record_id"], "anomaly_rank", first=1
    )
    return ranked.withColumn("is_alert", col("anomaly_score") > (threshold or 0.0))
