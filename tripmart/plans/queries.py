"""Report entry points that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import (
    dashboard,
    demand,
    estimates,
    kpis,
    maps,
    payments,
    revenue,
    risk,
    trends,
)
from tripmart.sources.catalog import parquet_identifier
from tripmart.sources.datasets import (
    read_corrections,
    read_feed,
    read_trips,
    table_path,
)
from tripmart.workspace import new_temp_path

# Default dashboard filters: regular paid trips with 1-4 passengers in December and January.
WINTER_RIDE_FILTERS = dashboard.Filters(
    first_date=date(2023, 12, 1),
    last_date=date(2024, 1, 31),
    payment_names=("Credit card", "Cash"),
    rate_names=("Standard rate", "Unknown"),
    min_passengers=1,
    max_passengers=4,
)


def revenue_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean, stddev, min, max and exact quartiles of trip revenue."""
    return revenue.describe(read_trips(spark, data_dir))


def revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip revenue percentiles from P10 to P99."""
    return revenue.percentile_table(read_trips(spark, data_dir))


def trip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate distance with revenue and tips, and passenger count with revenue."""
    return revenue.correlations(read_trips(spark, data_dir))


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-priced trips more than three standard deviations from the mean."""
    return revenue.highest_priced_outliers(read_trips(spark, data_dir))


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-sigma rule iteratively to find outliers masked by more extreme amounts."""
    return revenue.trimming_passes(read_trips(spark, data_dir))


def revenue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and share of trips for the high, medium and low value segments."""
    return revenue.revenue_by_segment(read_trips(spark, data_dir))


def revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per mile, as a ratio of totals and as a mean over trips."""
    return revenue.per_mile(read_trips(spark, data_dir))


def distance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and revenue per mile by distance bucket, shortest first."""
    return revenue.revenue_by_distance(read_trips(spark, data_dir))


def revenue_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its moving averages over the last 7 and 30 days with trips."""
    return trends.moving_averages(read_trips(spark, data_dir))


def daily_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day and week-over-week growth for the latest 30 days with trips."""
    return trends.daily_growth(read_trips(spark, data_dir))


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in trip count and revenue."""
    return trends.weekly_changes(read_trips(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, tips and distance by month."""
    return trends.monthly_summary(read_trips(spark, data_dir))


def vendor_calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's revenue trend over calendar days, accounting for days without trips."""
    return trends.vendor_trends(read_trips(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and share of trips by hour of day, busiest first."""
    return demand.by_hour_of_day(read_trips(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean fare by day of the week."""
    return demand.by_weekday(read_trips(spark, data_dir))


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly time series of trip counts."""
    return demand.by_clock_hour(read_trips(spark, data_dir))


def trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour and the mean trip count per hour of day."""
    return demand.volume_metrics(read_trips(spark, data_dir))


def duration_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 95th percentile and maximum trip duration by hour of day."""
    return demand.duration_stats(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips and when it was first reached."""
    return demand.daily_peak_concurrency(read_trips(spark, data_dir))


def passenger_trip_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean distance, fare and tip by passenger count."""
    return demand.averages_by_passenger_count(read_trips(spark, data_dir))


def passenger_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and share of trips by passenger count."""
    return demand.shares_by_passenger_count(read_trips(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, mean fare and share of revenue by payment type."""
    return payments.revenue_shares(read_trips(spark, data_dir))


def payment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment types by revenue, tipping and share of trips."""
    return payments.compare_payment_types(read_trips(spark, data_dir))


def tip_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tips, mean tip and share of tipped trips by payment type."""
    return payments.tip_summary(read_trips(spark, data_dir))


def payment_month_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue by payment type and pickup month."""
    return payments.monthly_cohorts(read_trips(spark, data_dir))


def top_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rate codes by revenue, including ties."""
    return payments.top_rates(read_trips(spark, data_dir))


def dispute_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, rate and amount of disputed trips per day."""
    return risk.daily_disputes(read_trips(spark, data_dir))


def dispute_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors, rate codes, passenger counts, hours and weekdays by dispute z-score."""
    return risk.disputes_by_factor(read_trips(spark, data_dir))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for all refunds and for those with no matching charge."""
    return risk.daily_refunds(read_trips(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of pending corrections on daily trip count and revenue."""
    return risk.restatement_impact(
        read_trips(spark, data_dir), read_corrections(spark, data_dir)
    )


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven headline KPIs with their value, unit and desired direction."""
    return kpis.headline(read_trips(spark, data_dir))


def distance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, total and maximum trip distance."""
    return kpis.distances(read_trips(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily KPI view in the current database and return its rows."""
    trips_table = parquet_identifier(spark, table_path(data_dir, "trips"))
    return kpis.publish_daily_view(spark, trips_table, spark.catalog.currentDatabase())


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly KPI view in the current database and return its rows."""
    trips_table = parquet_identifier(spark, table_path(data_dir, "trips"))
    return kpis.publish_hourly_view(spark, trips_table, spark.catalog.currentDatabase())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pre-aggregated dataset that backs the cards and charts for any filter."""
    dashboard_df = dashboard.refresh(
        read_trips(spark, data_dir), new_temp_path(spark, "dashboard")
    )
    return dashboard_df.drop("revenue_cents")


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPI cards and the charts by payment type, rate code and passenger count."""
    return dashboard.charts(dashboard.dataset(read_trips(spark, data_dir)))


def filtered_kpis(
    spark: SparkSession, data_dir: str, filters: dashboard.Filters = WINTER_RIDE_FILTERS
) -> DataFrame:
    """Return the KPI cards filtered by date, payment type, rate code and passenger count."""
    return dashboard.kpi_cards(read_trips(spark, data_dir), filters)


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of trip distances with ten equal-width bins."""
    return dashboard.distance_bins(read_trips(spark, data_dir))


def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per pickup point, for plotting on a map."""
    return maps.pickups(read_trips(spark, data_dir))


def dropoff_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per dropoff point, for plotting on a map."""
    return maps.dropoffs(read_trips(spark, data_dir))


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups, dropoffs and pickup revenue by grid cell so they can be plotted."""
    return maps.grid(read_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest routes between grid cells."""
    return maps.busiest_routes(read_trips(spark, data_dir))


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-density pickup cells into connected regions."""
    return maps.hotspot_regions(read_trips(spark, data_dir))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly trip revenue percentiles in one pass using a quantile sketch."""
    return estimates.monthly_percentiles(read_trips(spark, data_dir))


def approx_cohort_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips by payment type and month directly from the feed."""
    return estimates.estimate_cohort_trips(read_feed(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dimension's cardinality before the star schema is built."""
    return estimates.estimate_dimension_sizes(read_trips(spark, data_dir))


def approx_busy_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup points that account for at least 0.5% of all trips."""
    return estimates.busy_pickup_points(read_trips(spark, data_dir))
