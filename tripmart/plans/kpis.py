"""Headline KPIs and the catalog views that expose KPIs to BI tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tripmart.functions.decimals import hundredths_sql, mean, mean_sql, total, total_sql
from tripmart.functions.measures import (
    mean_fare,
    mean_tip_percentage,
    revenue,
    tip_rate,
    trip_count,
)
from tripmart.operators.reshape import metric_rows
from tripmart.schema import DROPOFF, PICKUP
from tripmart.sources import catalog

DAILY_VIEW = "vw_daily_kpis"
HOURLY_VIEW = "vw_hourly_kpis"

HIGHER_IS_BETTER = "Higher is better"


def headline(trips: DataFrame) -> DataFrame:
    """Return the seven headline KPIs with their value, unit and desired direction."""
    kpis = [
        ("Total Revenue", revenue(), "USD"),
        ("Total Trips", trip_count(), "Trips"),
        ("Average Trip Value", mean_fare(), "USD"),
        ("Average Trip Distance", mean("trip_distance"), "Miles"),
        ("Total Tips", total("tip_amount"), "USD"),
        ("Average Tip Percentage", mean_tip_percentage(), "%"),
        ("Tip Rate", tip_rate(), "%"),
    ]
    columns = ("kpi_name", "kpi_value", "unit")
    return metric_rows(trips, columns, kpis).withColumn(
        "direction", lit(HIGHER_IS_BETTER)
    )


def distances(trips: DataFrame) -> DataFrame:
    """Return the mean, total and maximum trip distance."""
    metrics = [
        ("Average Trip Distance", mean("trip_distance")),
        ("Total Distance Traveled", total("trip_distance")),
        ("Longest Trip", F.max("trip_distance")),
    ]
    return metric_rows(trips, ("metric", "value"), metrics).withColumn(
        "unit", lit("Miles")
    )


def publish_daily_view(
    spark: SparkSession, source_table: str, database: str
) -> DataFrame:
    """Create or replace the view of trips, vendors, revenue, tips and distance per pickup date.

    ``source_table`` is the SQL name of a mart's detail view or a trips table. The tip percentage is
    total daily tips divided by total daily fares, so it is weighted by fare.
    """
    tips_sql = hundredths_sql("tip_amount")
    fares_sql = hundredths_sql("fare_amount")
    query = f"""
        SELECT to_date({PICKUP}) AS metric_date,
               count(*) AS total_trips,
               count(DISTINCT vendorid) AS active_vendors,
               {total_sql("total_amount")} AS total_revenue,
               {mean_sql("total_amount")} AS avg_trip_value,
               {total_sql("tip_amount")} AS total_tips,
               {mean_sql("tip_amount")} AS avg_tip,
               {total_sql("trip_distance")} AS total_distance,
               {mean_sql("trip_distance")} AS avg_distance,
               round(round(try_divide(100 * {tips_sql}, {fares_sql}), 10), 2) AS tip_percentage
        {_timed_trips_clause(source_table)}
        GROUP BY ALL"""
    return catalog.publish_view(spark, database, DAILY_VIEW, query)


def publish_hourly_view(
    spark: SparkSession, source_table: str, database: str
) -> DataFrame:
    """Create or replace the view of trips, revenue, tips and distance per hour of day."""
    query = f"""
        SELECT hour({PICKUP}) AS pick_hour,
               count(*) AS trips,
               {total_sql("total_amount")} AS revenue,
               {mean_sql("total_amount")} AS avg_fare,
               {total_sql("tip_amount")} AS tips,
               {mean_sql("trip_distance")} AS avg_distance
        {_timed_trips_clause(source_table)}
        GROUP BY ALL"""
    return catalog.publish_view(spark, database, HOURLY_VIEW, query)


def _timed_trips_clause(source_table: str) -> str:
    return f"FROM {source_table} WHERE {PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL"
