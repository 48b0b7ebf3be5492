"""Vendor delivery quality: daily scores, date gaps and late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    to_date,
    unix_date,
)

from tripmart.functions import decimals
from tripmart.functions.clock import day_number, seconds_between_sql
from tripmart.functions.measures import trip_count
from tripmart.functions.trips import pickup_date
from tripmart.operators.quantiles import quantile, rank_values
from tripmart.operators.reshape import summarise
from tripmart.quality import rules
from tripmart.schema import DROPOFF, PICKUP
from tripmart.workspace import checkpoint

GAP = "gap"
STRAY_DATE = "stray_date"

# A new delivery period starts when consecutive trip dates are more than this many days apart.
MAX_GAP_DAYS = 366


def grade_deliveries(feed: DataFrame) -> DataFrame:
    """Compute four quality scores and an overall grade per vendor and arrival date."""
    violations = {
        "completeness_score": rules.findings(rules.NULL_RULES),
        "uniqueness_score": count("*") - count_distinct("record_id"),
        "revenue_score": rules.findings(rules.REVENUE_RULES),
        "distance_score": rules.findings(rules.DISTANCE_RULES),
    }
    arrival_date = to_date("arrived_at").alias("arrival_date")
    deliveries = summarise(
        feed, arrival_date, "vendorid", records=count("*"), **violations
    )
    record_count = col("records")
    overall_score = decimals.round_half_up(
        rules.score(record_count * len(violations), expr(" + ".join(violations)))
    )
    return deliveries.select(
        "arrival_date",
        "vendorid",
        "records",
        *(rules.score(record_count, col(name)).alias(name) for name in violations),
        overall_score.alias("overall_score"),
        rules.grade(overall_score).alias("status"),
    )


def find_calendar_gaps(
    trips: DataFrame, period: tuple[date, date] | None = None
) -> DataFrame:
    """Find each vendor's missing date ranges in the delivery period and trip dates outside it.

    ``finding`` is either ``GAP`` or ``STRAY_DATE``; the latter suggests a clock error. Trip counts
    before and after a gap help distinguish a missing delivery from a low-volume vendor, and are
    null at the period boundaries. ``period`` defaults to the one with the most distinct trip dates.
    """
    dated_trips = trips.dropna(subset=PICKUP)
    day = unix_date(pickup_date()).alias("day")
    daily = checkpoint(summarise(dated_trips, "vendorid", day, trips=trip_count()))
    first_day, last_day = (
        map(day_number, period) if period else _infer_delivery_period(daily)
    )
    in_period = col("day").between(first_day, last_day)

    sentinel_days = explode(lit([first_day - 1, last_day + 1])).alias("day")
    sentinel_rows = (
        daily.select("vendorid").distinct().select("vendorid", sentinel_days)
    )
    vendor_window = Window.partitionBy("vendorid").orderBy("day")
    gaps = (
        daily.where(in_period)
        .unionByName(sentinel_rows, allowMissingColumns=True)
        .select(
            "vendorid",
            lit(GAP).alias("finding"),
            (lag("day").over(vendor_window) + 1).alias("first"),
            (col("day") - 1).alias("last"),
            lit(0).cast("long").alias("trips"),
            lag("trips").over(vendor_window).alias("trips_before"),
            col("trips").alias("trips_after"),
        )
    )
    out_of_period = daily.where(~in_period).selectExpr(
        "vendorid", f"'{STRAY_DATE}' AS finding", "day AS first", "day AS last", "trips"
    )
    return (
        gaps.where("first <= last")
        .unionByName(out_of_period, allowMissingColumns=True)
        .selectExpr(
            "vendorid",
            "finding",
            "date_from_unix_date(first) AS first_date",
            "date_from_unix_date(last) AS last_date",
            "last - first + 1 AS days",
            "trips",
            "trips_before",
            "trips_after",
        )
    )


def _infer_delivery_period(daily: DataFrame) -> tuple[int, int]:
    """Return the first and last epoch day of the period with the most dates (latest on ties)."""
    day_window = Window.orderBy("day")
    is_break = col("day") - lag("day").over(day_window) > MAX_GAP_DAYS
    days = daily.select("day").distinct().withColumn("is_break", is_break)
    periods = days.withColumn("period", count_if("is_break").over(day_window))
    spans = summarise(
        periods, "period", dates=count("*"), first=F.min("day"), last=F.max("day")
    )
    main_period = spans.orderBy(desc("dates"), desc("period")).first()
    return (main_period["first"], main_period["last"]) if main_period else (0, 0)


def lateness_by_vendor(feed: DataFrame) -> DataFrame:
    """Summarise each vendor's dropoff-to-arrival delay in minutes, including duplicate messages.

    Shows how long real-time metrics must wait for late data, and the share of messages that a
    one-hour cutoff would miss.
    """
    delays = feed.dropna(subset=DROPOFF).selectExpr(
        "vendorid", f"{seconds_between_sql(DROPOFF, 'arrived_at')} / 60 AS minutes"
    )
    message_count = F.sum("copies")
    return summarise(
        rank_values(delays, "minutes", by=["vendorid"]),
        "vendorid",
        records=message_count,
        early_records=expr("sum(IF(minutes < 0, copies, 0))"),
        over_an_hour_pct=decimals.percent(
            expr("sum(IF(minutes > 60, copies, 0))"), message_count
        ),
        median_minutes=quantile("minutes", 0.5),
        p95_minutes=quantile("minutes", 0.95),
        p99_minutes=quantile("minutes", 0.99),
        max_minutes=F.max("minutes"),
    )
