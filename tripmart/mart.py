"""A published data mart: a persisted star schema with its derived views and dashboard dataset."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.etl import wide
from tripmart.etl.load import register_tables
from tripmart.incremental.archive import archive_trips
from tripmart.incremental.star_corrections import apply_star_corrections
from tripmart.incremental.star_merge import merge_into_star
from tripmart.plans import dashboard, kpis
from tripmart.sources.catalog import quoted
from tripmart.sources.tables import read_table

DASHBOARD_TABLE = "dashboard"


@dataclass(frozen=True)
class Mart:
    """A star schema stored in ``folder`` and exposed in ``database``. All jobs are idempotent."""

    spark: SparkSession
    folder: str
    database: str

    def publish(self) -> None:
        """Register the current star schema, then refresh all views and the dashboard dataset."""
        spark, database = self.spark, self.database
        register_tables(spark, self.folder, database)
        wide.publish_wide_view(spark, database)
        details = wide.publish_detail_view(spark, database)
        kpis.publish_daily_view(spark, quoted(database, wide.DETAIL_VIEW), database)
        kpis.publish_hourly_view(spark, quoted(database, wide.DETAIL_VIEW), database)
        dashboard.refresh(details, f"{self.folder}/{DASHBOARD_TABLE}")

    def update(
        self, records: DataFrame | None = None, corrections: DataFrame | None = None
    ) -> None:
        """Run the daily load: merge new trip ``records``, apply ``corrections`` and publish."""
        if records is not None:
            merge_into_star(records, self.folder)
        if corrections is not None:
            apply_star_corrections(corrections, self.folder)
        self.publish()

    def archive(
        self, archive_folder: str, as_of: date, retention_days: int = 90
    ) -> None:
        """Move trips past the retention period to an archive star schema, then republish."""
        archive_trips(self.spark, self.folder, archive_folder, as_of, retention_days)
        self.publish()

    def table(self, name: str) -> DataFrame:
        """Return a published table or view."""
        return self.spark.table(quoted(self.database, name))

    def dashboard_dataset(self) -> DataFrame:
        """Read the dataset that backs the dashboard's cards and charts."""
        return read_table(self.spark, f"{self.folder}/{DASHBOARD_TABLE}")
