"""Test what the cross-checks do not cover: sort order, options, views and hand-computed cases."""

from datetime import date, timedelta

import pytest

from tests.support import NOON, assert_same_rows, make_df, trip
from tripmart.plans import dashboard, demand, payments, queries, revenue, risk, trends
from tripmart.schema import PICKUP, TRIP_CORRECTIONS
from tripmart.sources.datasets import read_trips


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (queries.revenue_moving_averages, ["trip_date"], False),
        (queries.payment_month_cohorts, ["cohort_month", "payment_type_name"], False),
        (queries.revenue_outliers, ["total_amount"], True),
        (queries.revenue_segments, ["segment_revenue"], True),
        (queries.payment_comparison, ["total_revenue"], True),
        (queries.peak_hours, ["trips"], True),
        (queries.top_rate_codes, ["revenue_rank"], False),
        (queries.passenger_trip_averages, ["passenger_count"], False),
        (queries.daily_revenue_growth, ["trip_date"], True),
        (queries.revenue_by_payment, ["total_revenue"], True),
        (queries.passenger_shares, ["passenger_count"], False),
        (queries.monthly_performance, ["pick_year", "pick_month"], False),
        (queries.weekly_performance, ["week_start"], True),
        (queries.tip_efficiency, ["total_tips"], True),
    ],
)
def test_reports_have_expected_sort_order(spark, data_dirs, query, columns, descending):
    sort_keys = [
        [row[name] for name in columns]
        for row in query(spark, data_dirs["sf0.001"]).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


def test_weekdays_are_ordered_sunday_to_saturday(spark, data_dirs):
    days = [
        row[0][:3]
        for row in queries.weekday_pattern(spark, data_dirs["sf0.001"]).collect()
    ]
    assert days == ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def test_missing_dates_are_skipped_in_row_windows_but_counted_in_calendar_windows(
    spark,
):
    amounts = {0: 70.0, 1: 140.0, 7: 35.0}
    trips_df = make_df(
        spark, [trip(NOON + timedelta(n), total_amount=x) for n, x in amounts.items()]
    )
    row_based = trends.moving_averages(trips_df).collect()
    calendar_based = trends.moving_averages(trips_df, calendar=True).collect()
    assert [row.moving_avg_7days for row in row_based] == [70.0, 105.0, 81.67]
    assert [row.moving_avg_7days for row in calendar_based] == [10.0, 30.0, 25.0]
    assert trends.daily_growth(trips_df, latest=1).first()[2:] == (140.0, -75.0, None)
    assert trends.daily_growth(trips_df, latest=1, calendar=True).first()[2:] == (
        0.0,
        None,
        -50.0,
    )


def test_rate_codes_with_equal_decimal_sums_tie_for_last_rank(spark):
    amounts = [
        (1, 9.0),
        (2, 8.0),
        (3, 7.0),
        (4, 6.0),
        (5, 0.1),
        (5, 0.2),
        (6, 0.3),
        (99, None),
    ]
    trips_df = make_df(
        spark, [trip(ratecodeid=code, total_amount=x) for code, x in amounts]
    )
    assert [row.revenue_rank for row in payments.top_rates(trips_df).collect()] == [
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_peak_hour_tie_resolves_to_earliest_hour(spark):
    trips_df = make_df(
        spark, [trip(NOON.replace(hour=hour)) for hour in (18, 18, 9, 9, 3)]
    )
    expected = [("Peak Hour", 2.0, 9), ("Average Trips per Hour", 1.67, None)]
    assert_same_rows(demand.volume_metrics(trips_df), expected)


def test_peak_concurrency_includes_overnight_trips_and_treats_dropoff_as_exclusive(
    spark,
):
    overnight = trip(NOON - timedelta(1), 2000)
    back_to_back = trip(NOON + timedelta(minutes=10))
    trips_df = make_df(
        spark, [overnight, trip(), back_to_back, trip(minutes=0), trip(minutes=-5)]
    )
    expected = [
        (overnight[PICKUP].date(), 1, overnight[PICKUP]),
        (NOON.date(), 2, NOON),
    ]
    assert_same_rows(demand.daily_peak_concurrency(trips_df), expected)


def test_peak_concurrency_can_occur_at_midnight_with_only_carried_over_trips(spark):
    midnights = [NOON + timedelta(days, hours=12) for days in range(4)]
    late_pickup = midnights[0] - timedelta(minutes=10)
    long_trip = trip(midnights[0] + timedelta(hours=9), minutes=(3 * 24 - 9) * 60)
    trips_df = make_df(
        spark, [*[trip(late_pickup, 30)] * 5, trip(late_pickup, 10), long_trip]
    )
    expected = zip([late_pickup, *midnights], [6, 5, 1, 1])
    assert_same_rows(
        demand.daily_peak_concurrency(trips_df),
        [(ts.date(), n, ts) for ts, n in expected],
    )


def test_distance_bucket_upper_bounds_are_inclusive(spark):
    rides = [(0.0, 5.0), (1.0, 6.0), (0.5, 6.0), (200.0, 100.0), (None, 9.0)]
    trips_df = make_df(
        spark, [trip(trip_distance=miles, total_amount=x) for miles, x in rides]
    )
    assert list(map(tuple, revenue.revenue_by_distance(trips_df).collect())) == [
        (None, 0.0, 1, 5.0, 5.0, None, 25.0),
        (0.0, 1.0, 2, 12.0, 6.0, 8.0, 50.0),
        (100.0, None, 1, 100.0, 100.0, 0.5, 25.0),
    ]


def test_revenue_per_mile_as_ratio_of_sums_and_mean_of_ratios(spark):
    rides = [(1.0, 10.0), (9.0, 18.0), (0.0, 12.0), (10.0, None), (None, 99.0)]
    trips_df = make_df(
        spark, [trip(trip_distance=miles, total_amount=x) for miles, x in rides]
    )
    assert tuple(revenue.per_mile(trips_df).first()) == (2.0, 6.0)


def test_charge_matches_at_most_one_refund(spark):
    charge_and_refunds = [trip(total_amount=x) for x in (13.3, -13.3, -13.3, -4.0)]
    trips_df = make_df(spark, [*charge_and_refunds, trip(minutes=3, total_amount=4.0)])
    assert_same_rows(risk.daily_refunds(trips_df), [(NOON.date(), 3, 30.6, 2, 17.3)])


def test_many_disputes_rank_above_high_dispute_rate_from_single_trip(spark):
    records = (
        [trip()] * 79
        + [trip(vendorid=2)] * 10
        + [trip(vendorid=2, payment_type=4)] * 10
    )
    trips_df = make_df(spark, [*records, trip(ratecodeid=3, payment_type=4)])
    assert [tuple(row) for row in risk.disputes_by_factor(trips_df).take(2)] == [
        ("vendor", "2", 20, 10, 50.0, 4.55, 5.57),
        ("rate", "Newark", 1, 1, 100.0, 9.09, 2.84),
    ]


def test_restatement_moves_trip_and_revenue_to_corrected_date(spark):
    next_day = NOON + timedelta(days=1)
    versions = [
        trip(next_day, trip_id=0, corrected_at=next_day, total_amount=20.0),
        trip(trip_id=0, corrected_at=NOON, total_amount=99.0),
    ]
    trips_df = make_df(spark, [trip()] * 2)
    corrections_df = make_df(spark, versions, TRIP_CORRECTIONS)
    assert_same_rows(
        risk.restatement_impact(trips_df, corrections_df),
        [
            (NOON.date(), 2, 1, 26.6, 13.3, -50.0),
            (next_day.date(), 0, 1, 0.0, 20.0, None),
        ],
    )


def test_kpi_views_persist_across_sessions_and_are_replaced_on_rerun(spark, data_dirs):
    for dataset in ("sf0.001", "single"):
        queries.daily_kpis(spark, data_dirs[dataset])
        queries.hourly_kpis(spark, data_dirs[dataset])
    other_session = spark.newSession()
    assert other_session.table("vw_daily_kpis").first().total_trips == 1
    assert other_session.table("vw_hourly_kpis").count() == 1


@pytest.mark.parametrize(
    "filters",
    [
        dashboard.NO_FILTERS,
        queries.WINTER_RIDE_FILTERS,
        dashboard.Filters(last_date=date(2024, 1, 31)),
        dashboard.Filters(rate_names=["Unknown"], max_passengers=0),
        dashboard.Filters(payment_names=[]),
    ],
)
def test_kpis_from_materialized_dataset_match_kpis_from_trips(
    spark, data_dirs, tmp_path, filters
):
    trips_df = read_trips(spark, data_dirs["awkward"])
    dashboard.refresh(trips_df.limit(5), str(tmp_path))
    charts_df = dashboard.charts(dashboard.refresh(trips_df, str(tmp_path)), filters)
    kpis = {row.chart: row.value for row in charts_df.where("label = 'all'").collect()}
    assert kpis == dashboard.kpi_cards(trips_df, filters).first().asDict()
