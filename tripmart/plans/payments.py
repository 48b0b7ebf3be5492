"""Revenue and tip reports by payment type and rate code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tripmart.functions.decimals import from_hundredths, mean, share_of_total, total
from tripmart.functions.labels import payment_name, rate_name
from tripmart.functions.measures import (
    mean_fare,
    mean_tip_percentage,
    revenue,
    revenue_cents,
    tip_rate,
    trip_count,
)
from tripmart.functions.trips import has_timestamps, pickup_month
from tripmart.operators.reshape import summarise, filter_top_ranks


def _summarise_by_payment(
    rows: DataFrame, /, *extra_keys: Column, **measures: Column
) -> DataFrame:
    valid_trips = rows.where("payment_type IS NOT NULL")
    return summarise(
        valid_trips, payment_name(), *extra_keys, trips=trip_count(), **measures
    )


def revenue_shares(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and revenue share per payment type, by revenue descending."""
    summary = _summarise_by_payment(
        trips, total_revenue=revenue(), avg_revenue=mean_fare(), cents=revenue_cents()
    )
    shares = summary.withColumn("revenue_share_pct", share_of_total("cents")).drop(
        "cents"
    )
    return shares.orderBy(desc("total_revenue"), "payment_type_name")


def compare_payment_types(trips: DataFrame) -> DataFrame:
    """Return revenue, tip metrics and trip share per payment type, by revenue descending."""
    summary = _summarise_by_payment(
        trips,
        total_revenue=revenue(),
        avg_revenue=mean_fare(),
        avg_tip=mean("tip_amount"),
        avg_tip_percentage=mean_tip_percentage(),
    )
    shares = summary.withColumn("market_share_pct", share_of_total("trips"))
    return shares.orderBy(desc("total_revenue"), "payment_type_name")


def tip_summary(trips: DataFrame) -> DataFrame:
    """Return total tips, mean tip and tipped-trip share per payment type, by tips descending."""
    return _summarise_by_payment(
        trips,
        total_tips=total("tip_amount"),
        avg_tip=mean("tip_amount"),
        tip_rate_pct=tip_rate(),
    ).orderBy(desc("total_tips"), "payment_type_name")


def monthly_cohorts(trips: DataFrame) -> DataFrame:
    """Return trip count and revenue per payment type and month.

    Trip IDs are unique, so a row count gives the distinct trip count without shuffling every ID.
    """
    month = pickup_month().alias("cohort_month")
    cohorts = _summarise_by_payment(
        trips.where(has_timestamps()), month, cohort_revenue=revenue()
    )
    return cohorts.orderBy("cohort_month", "payment_type_name")


def top_rates(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` rate codes ranked by unrounded revenue, including ties."""
    valid_trips = trips.where("ratecodeid IS NOT NULL")
    summary = summarise(
        valid_trips, rate_name(), trips=trip_count(), cents=revenue_cents()
    )
    return (
        filter_top_ranks(summary, [desc("cents")], top_n, "revenue_rank")
        .withColumn("revenue", from_hundredths("cents"))
        .select("rate_code_name", "trips", "revenue", "revenue_rank")
        .orderBy("revenue_rank", "rate_code_name")
    )
