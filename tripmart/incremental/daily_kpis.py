"""A persisted daily KPI table, refreshed incrementally with new and late-arriving trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, try_divide

from tripmart.functions.clock import is_in_dates
from tripmart.functions.decimals import from_hundredths, sum_hundredths, merged
from tripmart.functions.measures import revenue_cents, trip_count
from tripmart.functions.trips import has_timestamps, pickup_date
from tripmart.incremental.ledger import append_new_trips, read_trips_for_dates
from tripmart.operators.reshape import summarise
from tripmart.sources.tables import read_table, write_table
from tripmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

KPI_SCHEMA = (
    "metric_date date, total_trips bigint, active_vendors bigint, total_revenue double, "
    "avg_trip_value double, total_tips double, refreshed boolean"
)


class DailyKpiTable:
    """KPIs per pickup date, covering historical trips and subsequent incremental loads.

    The history is read once and stored as subtotals per date and vendor. Affected dates are
    recomputed from those subtotals and the loaded trips, never incremented, so refreshes are
    idempotent.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.history_path = f"{base_dir}/history"
        self.arrivals_path = f"{base_dir}/arrivals"
        self.table = VersionedTable(
            spark,
            f"{base_dir}/kpis",
            KPI_SCHEMA,
            ["metric_date"],
            "trunc(metric_date, 'month')",
        )

    def build(self, trips: DataFrame) -> None:
        """Initialize the table in an unused folder, counting every historical row as a trip."""
        subtotals = _compute_subtotals(trips, arrived=False)
        write_table(subtotals, self.history_path)
        self.table.replace(
            _compute_kpis(read_table(self.spark, self.history_path, subtotals.schema))
        )

    def refresh(self, records: DataFrame) -> None:
        """Ingest a batch of feed records and upsert the KPIs for their pickup dates only."""
        dates = append_new_trips(
            records.where(has_timestamps()), self.arrivals_path
        ).dates
        arrivals = _compute_subtotals(
            read_trips_for_dates(self.spark, self.arrivals_path, dates), arrived=True
        )
        history = read_table(self.spark, self.history_path, arrivals.schema)
        affected_subtotals = history.where(
            is_in_dates(col("metric_date"), dates)
        ).union(arrivals)
        self.table.upsert(_compute_kpis(affected_subtotals))
        log.info("refreshed the KPIs of %d dates", len(dates))

    def read(self) -> DataFrame:
        """Return the current KPIs; ``refreshed`` flags dates with incrementally loaded trips."""
        return self.table.read()


def _compute_subtotals(trips: DataFrame, arrived: bool) -> DataFrame:
    return summarise(
        trips.where(has_timestamps()),
        pickup_date().alias("metric_date"),
        "vendorid",
        trips=trip_count(),
        priced_trips=count("total_amount"),
        revenue_cents=revenue_cents(),
        tip_cents=sum_hundredths("tip_amount"),
    ).withColumn("arrived", lit(arrived))


def _compute_kpis(subtotals: DataFrame) -> DataFrame:
    total_cents = merged("revenue_cents")
    return summarise(
        subtotals,
        "metric_date",
        total_trips=F.sum("trips"),
        active_vendors=count_distinct("vendorid"),
        total_revenue=from_hundredths(total_cents),
        avg_trip_value=from_hundredths(try_divide(total_cents, F.sum("priced_trips"))),
        total_tips=from_hundredths(merged("tip_cents")),
        refreshed=bool_or("arrived"),
    )
