"""Revenue at risk: disputes, refunds and restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dayofweek,
    desc,
    greatest,
    hour,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from tripmart.functions.clock import weekday_name
from tripmart.functions.decimals import (
    from_hundredths,
    sum_hundredths,
    percent,
    round_half_up,
    total,
)
from tripmart.functions.labels import DISPUTE, rate_name
from tripmart.functions.measures import dispute_count, dispute_rate, trip_count
from tripmart.functions.trips import has_timestamps, pickup_date
from tripmart.operators.dedup import get_latest_records
from tripmart.operators.reshape import summarise
from tripmart.operators.thinning import key_hash, split_by_keys
from tripmart.schema import CORRECTION_ORDER, DROPOFF, PICKUP, RIDE_KEY


def daily_disputes(trips: DataFrame) -> DataFrame:
    """Return the count, rate and amount of disputed trips for each day with trips."""
    return summarise(
        trips.where(has_timestamps()),
        pickup_date().alias("trip_date"),
        trips=trip_count(),
        disputes=dispute_count(),
        dispute_rate_pct=dispute_rate(),
        disputed_amount=zeroifnull(
            total(f"IF(payment_type = {DISPUTE}, total_amount, NULL)")
        ),
    )


def disputes_by_factor(trips: DataFrame) -> DataFrame:
    """Return the dispute rate per level of vendor, rate code, hour, weekday and passenger count.

    ``lift`` is a level's dispute rate divided by the overall rate. ``z_score`` is the observed minus
    expected dispute count in standard errors; sorting by it keeps noise in rare levels from ranking
    first. Trips are aggregated once per combination of levels, then rolled up for each factor.
    """
    combination_counts = summarise(
        trips,
        "vendorid",
        "ratecodeid",
        "passenger_count",
        hour(PICKUP).alias("hour"),
        dayofweek(PICKUP).alias("weekday"),
        trips=trip_count(),
        disputes=dispute_count(),
    )
    factors = {
        "vendor": col("vendorid"),
        "rate": rate_name(),
        "passengers": col("passenger_count"),
        "pickup_hour": col("hour"),
        "pickup_weekday": weekday_name("weekday"),
    }
    factor_columns = [
        level.cast("string").alias(factor) for factor, level in factors.items()
    ]
    level_counts = summarise(
        combination_counts.unpivot(
            ["trips", "disputes"], factor_columns, "factor", "level"
        ),
        "factor",
        "level",
        trips=F.sum("trips"),
        disputes=F.sum("disputes"),
    )

    factor_window = Window.partitionBy("factor")
    baseline_rate = F.sum("disputes").over(factor_window) / F.sum("trips").over(
        factor_window
    )
    observed = col("disputes")
    expected = col("trips") * baseline_rate
    standard_error = sqrt(expected * (1 - baseline_rate))
    return level_counts.select(
        "*",
        percent(observed, "trips").alias("dispute_rate_pct"),
        round_half_up(try_divide(observed, expected)).alias("lift"),
        round_half_up(try_divide(observed - expected, standard_error)).alias("z_score"),
    ).orderBy(desc("z_score"), "factor", "level")


def daily_refunds(trips: DataFrame) -> DataFrame:
    """Return totals by pickup date for all refunds and for those with no matching charge.

    A refund is a record with a negative total. It reverses one charge with the same ride key and
    amount. Matching compares counts per ride and amount, so duplicates cause no join fan-out.
    Refunds are rare, so charges for rides without one are filtered out before the shuffle.
    """
    amount = col("total_amount")
    records = trips.dropna(subset=PICKUP).where(amount != 0)
    refunded_rides, _ = split_by_keys(
        records, RIDE_KEY, records.where(amount < 0).select(key_hash(RIDE_KEY))
    )
    refund_counts = summarise(
        refunded_rides,
        *RIDE_KEY,
        F.abs(amount).alias("amount"),
        refunds=count_if(amount < 0),
        unmatched=greatest(count_if(amount < 0) - count_if(amount > 0), lit(0)),
    )
    return summarise(
        refund_counts.where("refunds > 0"),
        pickup_date().alias("trip_date"),
        refunds=F.sum("refunds"),
        refunded_amount=from_hundredths(sum_hundredths("amount", weight="refunds")),
        unmatched_refunds=F.sum("unmatched"),
        unmatched_amount=from_hundredths(sum_hundredths("amount", weight="unmatched")),
    )


def restatement_impact(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compare trip count and revenue by pickup date before and after applying corrections.

    Every trip contributes to both totals. Corrected trips are then subtracted from the "after"
    total, and each one's latest correction is added on its corrected pickup date. Null amounts
    count as 0. No table is modified.
    """
    required_columns = ("trip_id", PICKUP, DROPOFF, "total_amount")
    correction_records = corrections.select(*required_columns, *CORRECTION_ORDER)
    latest_corrections = get_latest_records(
        correction_records, "trip_id", CORRECTION_ORDER
    )
    superseded = trips.join(latest_corrections, "trip_id", "left_semi")

    def add_weights(df: DataFrame, before: int, after: int) -> DataFrame:
        return df.select(*required_columns).withColumns(
            {"before": lit(before), "after": lit(after)}
        )

    def sum_cents(weight: str) -> Column:
        return zeroifnull(sum_hundredths("total_amount", weight))

    weighted = (
        add_weights(trips, 1, 1)
        .union(add_weights(superseded, 0, -1))
        .union(add_weights(latest_corrections, 0, 1))
    )
    return summarise(
        weighted.where(has_timestamps()),
        pickup_date().alias("trip_date"),
        trips_before=F.sum("before"),
        trips_after=F.sum("after"),
        revenue_before=from_hundredths(sum_cents("before")),
        revenue_after=from_hundredths(sum_cents("after")),
        revenue_change_pct=percent(sum_cents("(after - before)"), sum_cents("before")),
    )
