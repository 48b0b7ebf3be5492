"""Dashboard filters, KPI cards and charts, and the pre-aggregated dataset that backs them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tripmart.functions.decimals import from_hundredths, merged
from tripmart.functions.labels import payment_name, rate_name
from tripmart.functions.measures import mean_fare, revenue, revenue_cents, trip_count
from tripmart.functions.trips import has_timestamps, pickup_date
from tripmart.operators.reshape import summarise
from tripmart.operators.statistics import histogram
from tripmart.schema import PICKUP
from tripmart.sources.tables import read_table, create_small_dataframe, write_table

log = logging.getLogger(__name__)

CARDS = ("total_revenue", "total_trips", "avg_fare")
CARD_LABEL = "all"


@dataclass(frozen=True)
class Filters:
    """The four optional dashboard filters. Ranges are inclusive; active filters exclude nulls."""

    first_date: date | None = None
    last_date: date | None = None
    payment_names: Sequence[str] | None = None
    rate_names: Sequence[str] | None = None
    min_passengers: int | None = None
    max_passengers: int | None = None

    def on_trips(self) -> Column:
        """Return the predicate for trips, with extra timestamp bounds for predicate pushdown."""
        date_col = when(has_timestamps(), pickup_date())
        conditions = self._conditions(date_col, payment_name(), rate_name())
        if self.first_date:
            conditions.append(expr(f"{PICKUP} >= TIMESTAMP_NTZ '{self.first_date}'"))
        if self.last_date:
            end_of_day = datetime.combine(self.last_date, time.max)
            conditions.append(expr(f"{PICKUP} <= TIMESTAMP_NTZ '{end_of_day}'"))
        return reduce(and_, reversed(conditions), lit(True))

    def on_dataset(self) -> Column:
        """Return the equivalent predicate for the dashboard dataset."""
        columns = map(col, ("pickup_date", "payment_type_name", "rate_code_name"))
        return reduce(and_, self._conditions(*columns), lit(True))

    def _conditions(
        self, date_col: Column, payment_col: Column, rate_col: Column
    ) -> list[Column]:
        passenger_count = col("passenger_count")
        filter_specs = [
            (self.first_date, lambda start: date_col >= start),
            (self.last_date, lambda end: date_col <= end),
            (self.payment_names, lambda names: payment_col.isin(list(names))),
            (self.rate_names, lambda names: rate_col.isin(list(names))),
            (self.min_passengers, lambda minimum: passenger_count >= minimum),
            (self.max_passengers, lambda maximum: passenger_count <= maximum),
        ]
        return [
            predicate(value) for value, predicate in filter_specs if value is not None
        ]


NO_FILTERS = Filters()


def kpi_cards(trips: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Compute the three KPI card values directly from trips, as a single row."""
    return summarise(
        trips.where(filters.on_trips()),
        total_trips=trip_count(),
        total_revenue=revenue(),
        avg_fare=mean_fare(),
    )


def dataset(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by the four filter columns, keeping null groups.

    All measures are additive, so any subset of rows rolls up to exact card and chart values.
    ``revenue_cents`` holds the unrounded revenue for those rollups. ``trips`` may also be a star
    schema view, which has name columns instead of codes.
    """
    decoders = {"payment_type_name": payment_name, "rate_code_name": rate_name}
    return summarise(
        trips,
        when(has_timestamps(), pickup_date()).alias("pickup_date"),
        *(
            name if name in trips.columns else decode()
            for name, decode in decoders.items()
        ),
        "passenger_count",
        trips=trip_count(),
        priced_trips=count("total_amount"),
        revenue=revenue(),
        revenue_cents=revenue_cents(),
    )


def refresh(trips: DataFrame, path: str) -> DataFrame:
    """Overwrite the dashboard dataset at ``path`` and read it back."""
    summary = dataset(trips)
    log.info("refreshed the dashboard dataset: %d rows", write_table(summary, path))
    return read_table(trips.sparkSession, path, summary.schema)


def charts(summary: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Roll the dataset up to ``chart``, ``label`` and ``value`` for cards and overview charts."""
    labels = {
        **dict.fromkeys(CARDS, lit(CARD_LABEL)),
        "revenue_by_payment": col("payment_type_name"),
        "revenue_by_rate_code": col("rate_code_name"),
        "avg_fare_by_passengers": col("passenger_count").cast("string"),
    }
    chart_keys = [
        struct(lit(chart).alias("chart"), label.alias("label"))
        for chart, label in labels.items()
    ]
    exploded = summary.where(filters.on_dataset()).select(
        inline(array(*chart_keys)), "trips", "priced_trips", "revenue_cents"
    )
    default_cards = create_small_dataframe(
        summary.sparkSession,
        [(card, CARD_LABEL, 0, 0, None) for card in CARDS],
        "chart string, label string, trips bigint, priced_trips bigint, revenue_cents double",
    )
    chart = col("chart")
    total_cents = merged("revenue_cents")
    cents_per_trip = try_divide(total_cents, F.sum("priced_trips"))
    value = (
        when(chart == "total_trips", F.sum("trips"))
        .when(chart.startswith("avg_fare"), from_hundredths(cents_per_trip))
        .otherwise(from_hundredths(total_cents))
    )
    return summarise(exploded.union(default_cards), "chart", "label", value=value)


def distance_bins(trips: DataFrame, bins: int = 10) -> DataFrame:
    """Count trips in equal-width distance bins."""
    bin_counts = histogram(trips, "trip_distance", bins)
    return bin_counts.withColumnRenamed("count", "trips").orderBy("bin")
