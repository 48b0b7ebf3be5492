"""Entry points for model training and scoring on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import anomalies, areas, demand, fares, tips
from tripmart.sources.datasets import read_feed, read_trips

# Default start dates of the backtest holdout periods.
TIP_BACKTEST_START = date(2024, 3, 1)
DEMAND_BACKTEST_START = date(2024, 3, 25)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into ten areas for geographic reporting without a zone map."""
    return areas.fit_pickup_areas(read_trips(spark, data_dir))


def fare_model_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress fares on distance and duration, and return the outlier trips."""
    return fares.find_mischarged_trips(read_trips(spark, data_dir))


def tip_propensity(
    spark: SparkSession, data_dir: str, split_date: date = TIP_BACKTEST_START
) -> DataFrame:
    """Train a tip probability model on card trips before ``split_date`` and score the rest."""
    return tips.backtest_tip_model(read_trips(spark, data_dir), split_date)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = DEMAND_BACKTEST_START
) -> DataFrame:
    """Forecast hourly trip counts for one week and return them alongside the actuals."""
    return demand.forecast_hourly_demand(read_trips(spark, data_dir), start_date)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feed records by anomaly score against historical trips, with a main reason for each."""
    return anomalies.rank_anomalies(
        read_trips(spark, data_dir), read_feed(spark, data_dir)
    )
