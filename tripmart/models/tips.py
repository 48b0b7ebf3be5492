"""Logistic regression model of tip probability for card payments."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, hour, lit, weekday

from tripmart.functions.keys import fingerprint
from tripmart.functions.labels import CREDIT_CARD
from tripmart.functions.trips import duration_minutes
from tripmart.models.bands import Bins, integers, lookup_by_index, log_bins
from tripmart.schema import PICKUP, TRIP_COLUMNS
from tripmart.workspace import cached

# L2 regularization shrinks each weight towards 0 about as much as this many neutral trips would.
PRIOR_TRIPS = 20


def _features() -> dict[str, Bins]:
    """Return the features known before payment, excluding tip and total to avoid target leakage."""
    return {
        "vendor": integers(col("vendorid"), 1, 4),
        "hour": integers(hour(PICKUP), 0, 23),
        "weekend": integers((weekday(PICKUP) >= 5).cast("int"), 0, 1),
        "party": integers(col("passenger_count"), 1, 6),
        "rate": integers(col("ratecodeid"), 1, 5),
        "fare": log_bins(col("fare_amount"), 6, 12),
        "minutes": log_bins(duration_minutes(), 6, 12),
    }


@dataclass(frozen=True)
class TipModel:
    """Models the log-odds of a tip as the intercept plus one bin weight per feature."""

    intercept: float
    weights: Mapping[str, Sequence[float]]

    def probability(self) -> Column:
        """Return each trip's tip probability, which is never null."""
        features = _features()
        terms = [
            lookup_by_index(self.weights[name], features[name].number())
            for name in self.weights
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card payments, whose tips are reliably recorded, and add the ``tipped`` label."""
    paid_by_card = trips.where(col("payment_type") == CREDIT_CARD)
    valid_trips = paid_by_card.where(f"{PICKUP} IS NOT NULL AND tip_amount IS NOT NULL")
    return valid_trips.withColumn("tipped", col("tip_amount") > 0)


def fit_tip_model(train_df: DataFrame) -> TipModel:
    """Fit the tip model on the output of ``card_trips``.

    Records are deduplicated so that a meter resending the same message can't bias the weights.
    Trips in the same bins have identical feature vectors, so they are pre-aggregated into counts.
    The optimiser then iterates over those counts, whose size doesn't grow with the number of trips.
    """
    features = _features()
    bin_cols = [bins.number().alias(name) for name, bins in features.items()]
    deduplicated = train_df.select(
        fingerprint(TRIP_COLUMNS), "tipped", *bin_cols
    ).distinct()
    with cached(deduplicated.groupBy("tipped", *features).count()) as counts:
        label_counts = dict(counts.groupBy("tipped").sum("count").collect())
        num_tipped = label_counts.get(True, 0)
        num_untipped = label_counts.get(False, 0)
        if not num_tipped or not num_untipped:
            return TipModel(math.log((num_tipped + 1) / (num_untipped + 1)), {})

        one_hot_sql = ", ".join(
            f"double({name} = {bin_idx})"
            for name, bins in features.items()
            for bin_idx in range(bins.size)
        )
        encoded = counts.select(
            array_to_vector(expr(f"array({one_hot_sql})")).alias("features"),
            col("tipped").cast("double").alias("label"),
            "count",
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_TRIPS / 4 / (num_tipped + num_untipped),
            standardization=False,
            tol=1e-4,
        )
        model = regression.fit(encoded)
    coefficients = iter(model.coefficients.toArray().tolist())
    weights = {
        name: list(islice(coefficients, bins.size)) for name, bins in features.items()
    }
    return TipModel(model.intercept, weights)


def backtest_tip_model(trips: DataFrame, split_date: date) -> DataFrame:
    """Train on card trips before ``split_date`` and score those on or after it."""
    labelled = card_trips(trips)
    is_holdout = expr(f"{PICKUP} >= TIMESTAMP_NTZ '{split_date}'")
    probability = fit_tip_model(labelled.where(~is_holdout)).probability()
    return labelled.where(is_holdout).select(
        "trip_id", "tipped", probability.alias("tip_probability")
    )
