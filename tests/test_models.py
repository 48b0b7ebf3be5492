"""Tests that validate the models against brute-force results, ground truth and held-out data."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, to_date, when

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    read_stored_rows,
    trip,
    values_of,
)
from tripmart.models import anomalies, areas, demand, fares, queries, tips
from tripmart.schema import DROPOFF, PICKUP, PICKUP_POINT
from tripmart.sources.datasets import read_trips


def reference_auc(scores, is_positive) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    ranks = pd.Series(scores).rank()
    labels = np.asarray(is_positive)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_valid_clusters(rows, points: list[tuple], k: int = 10) -> None:
    assert [row.cluster_no for row in rows] == list(
        range(1, min(k, len(set(points))) + 1)
    )
    if not points:
        return
    centroids = [row[1:3] for row in rows]
    assert centroids == sorted(set(centroids))
    coordinates = np.array(points)
    squared_distances = ((coordinates[:, None, :] - np.array(centroids)) ** 2).sum(
        axis=2
    )
    for index, row in enumerate(rows):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert row.trips == in_cluster.sum() > 0
        assert row.squared_error == pytest.approx(
            squared_distances[in_cluster, index].sum()
        )
        assert (
            np.linalg.norm(coordinates[in_cluster].mean(axis=0) - centroids[index])
            <= 0.002
        )


def read_service_area_points(data_dir: str) -> list[tuple]:
    points = [
        values_of(row, PICKUP_POINT) for row in read_stored_rows(data_dir, "trips")
    ]
    return [
        p for p in points if None not in p and 40 <= p[0] <= 41.5 and -75 <= p[1] <= -73
    ]


def test_pickup_clusters_match_brute_force(spark, data_dir):
    assert_valid_clusters(
        queries.pickup_clusters(spark, data_dir).collect(),
        read_service_area_points(data_dir),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_ten_clusters_explain_most_of_the_variance(spark, data_dirs, folder):
    points = np.array(read_service_area_points(data_dirs[folder]))
    clusters = queries.pickup_clusters(spark, data_dirs[folder]).collect()
    squared_error = sum(row.squared_error for row in clusters)
    assert squared_error <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [3, 10, 14])
def test_points_in_same_grid_cell_get_separate_centroids(spark, distinct):
    points = [(40.7501 + n * 1e-5, -73.9801) for n in range(distinct)] * 3
    trips = make_df(spark, [dict(zip(PICKUP_POINT, point)) for point in points])
    assert_valid_clusters(areas.fit_pickup_areas(trips).collect(), points)


def test_fare_model_recovers_coefficients_and_flags_only_mischarged_trips(spark):
    rng = random.Random(4)
    rides = [(rng.randrange(1, 200) / 10, rng.randrange(1, 60)) for _ in range(500)]
    metered = [
        trip(
            minutes=minutes,
            trip_distance=miles,
            fare_amount=2.5 + 2 * miles + 0.4 * minutes,
        )
        for miles, minutes in rides
    ]
    model = fares.fit_fare_model(fares.metered_trips(make_df(spark, metered)))
    assert (model.base, model.per_mile, model.per_minute) == pytest.approx(
        (2.5, 2, 0.4)
    )
    assert fares.find_mischarged_trips(make_df(spark, metered)).isEmpty()

    outliers = [
        trip(fare_amount=90.0),
        trip(trip_distance=30.0),
        trip(fare_amount=90.0, ratecodeid=2),
    ]
    flagged = fares.find_mischarged_trips(make_df(spark, outliers + metered)).collect()
    assert {row.trip_id for row in flagged} == {0, 1}


def test_no_trips_are_flagged_when_duration_and_distance_are_collinear(spark):
    rides = [
        trip(minutes=3 * n, trip_distance=n / 10, fare_amount=5.0 + n % 7)
        for n in range(1, 50)
    ]
    overcharged = rides[0] | {"fare_amount": 900.0}
    assert fares.find_mischarged_trips(make_df(spark, [*rides, overcharged])).isEmpty()


def test_tip_model_generalizes_to_held_out_trips(spark, data_dirs):
    scored = queries.tip_propensity(spark, data_dirs["sf0.01"]).toPandas()
    assert len(scored) >= 2000
    assert reference_auc(scored.tip_probability, scored.tipped) >= 0.68
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.03
    )


def test_tip_model_is_robust_to_duplicates_of_one_untipped_trip(spark, data_dirs):
    trips = read_trips(spark, data_dirs["sf0.01"])
    duplicates = make_df(spark, [trip(tip_amount=0.0)] * (trips.count() // 2))
    scored = tips.backtest_tip_model(
        trips.union(duplicates), date(2024, 3, 1)
    ).toPandas()
    assert reference_auc(scored.tip_probability, scored.tipped) >= 0.68
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.03
    )


@pytest.mark.parametrize("folder", ["awkward", "nulls", "empty"])
def test_tip_model_scores_every_held_out_card_trip(spark, data_dirs, folder):
    expected = {
        row["trip_id"]: row["tip_amount"] > 0
        for row in read_stored_rows(data_dirs[folder], "trips")
        if row["payment_type"] == 1 and row["tip_amount"] is not None
        if (row[PICKUP] or NOON) >= datetime(2024, 3, 1)
    }
    rows = queries.tip_propensity(spark, data_dirs[folder]).collect()
    assert {row.trip_id: row.tipped for row in rows} == expected
    assert all(0 <= row.tip_probability <= 1 for row in rows)


def test_tip_model_has_no_target_leakage(spark, data_dirs):
    trips = read_trips(spark, data_dirs["sf0.001"])
    cutoff = date(2024, 3, 1)
    train_mask = when(to_date(PICKUP) >= cutoff, 0).otherwise(1)
    masked_cols = {
        name: col(name) * train_mask for name in ("tip_amount", "total_amount")
    }
    masked_scores = tips.backtest_tip_model(
        trips.withColumns(masked_cols), cutoff
    ).drop("tipped")
    assert_same_rows(
        masked_scores, tips.backtest_tip_model(trips, cutoff).drop("tipped").collect()
    )


@pytest.mark.parametrize(
    ("earlier_tips", "chance"), [([], 0.5), ([1.0] * 8, 0.9), ([0.0] * 8, 0.1)]
)
def test_empty_or_single_class_history_predicts_smoothed_tip_rate(
    spark, earlier_tips, chance
):
    training_rows = [
        trip(minutes=10 + n, tip_amount=tip) for n, tip in enumerate(earlier_tips)
    ]
    rows = [*training_rows, trip(datetime(2024, 3, 1))]
    scored = tips.backtest_tip_model(make_df(spark, rows), date(2024, 3, 1))
    assert scored.first().tip_probability == pytest.approx(chance)


def test_tip_probability_matches_observed_rate_for_frequent_feature_values(spark):
    similar = [
        trip(pickup_latitude=40 + n / 1e5, tip_amount=float(n % 10))
        for n in range(10_000)
    ]
    rows = [*similar, trip(datetime(2024, 3, 6, 12))]
    scored = tips.backtest_tip_model(make_df(spark, rows), date(2024, 3, 1))
    assert scored.first().tip_probability == pytest.approx(0.9, abs=0.01)


def test_forecast_covers_every_hour_with_actual_trip_counts(spark, data_dir):
    trips = read_stored_rows(data_dir, "trips")
    pickups = [row[PICKUP] for row in trips if row[PICKUP] and row[DROPOFF]]
    hourly_counts = (
        pd.Series(pickups, dtype="datetime64[us]").dt.floor("h").value_counts()
    )
    hours = [datetime(2024, 3, 25) + timedelta(hours=n) for n in range(168)]
    rows = queries.hourly_demand_forecast(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [
        (hour, hourly_counts.get(hour, 0)) for hour in hours
    ]
    assert all(row.forecast_trips >= 0 for row in rows)


def test_forecast_generalizes_to_held_out_week(spark, data_dirs):
    week = queries.hourly_demand_forecast(spark, data_dirs["sf0.1"]).toPandas()
    assert (
        week.forecast_trips - week.actual_trips
    ).abs().sum() <= 0.15 * week.actual_trips.sum()
    train_df = read_trips(spark, data_dirs["sf0.1"]).where(
        to_date(PICKUP) < date(2024, 3, 25)
    )
    train_only_forecast = demand.forecast_hourly_demand(
        train_df, date(2024, 3, 25)
    ).toPandas()
    assert list(train_only_forecast.forecast_trips) == pytest.approx(
        list(week.forecast_trips)
    )


def test_outages_and_outlier_dates_do_not_lower_forecast(spark):
    mondays = [datetime(2024, 3, day, 9) for day in (4, 18)]
    rows = [trip(monday) for monday in mondays for _ in range(40)] + [
        trip(datetime(2001, 1, 1, 9))
    ]
    forecast = demand.forecast_hourly_demand(
        make_df(spark, rows), date(2024, 3, 25), days=2
    ).collect()
    expected = [40 if hour % 24 == 9 else 0 for hour in range(48)]
    assert [row.forecast_trips for row in forecast] == pytest.approx(expected)


def test_forecast_adapts_to_sustained_demand_increase(spark):
    days = [datetime(2024, 3, 24, 9) - timedelta(age) for age in range(20 * 7)]
    rows = [
        trip(day)
        for age, day in enumerate(days)
        for _ in range(50 if age < 3 * 7 else 10)
    ]
    forecast = demand.forecast_hourly_demand(
        make_df(spark, rows), date(2024, 3, 25)
    ).collect()
    assert [row.forecast_trips for row in forecast if row.forecast_trips] == [50] * 7


@pytest.mark.parametrize("flood", [420, 2000])
def test_single_day_spike_does_not_inflate_forecast(spark, flood):
    days = [datetime(2024, 3, day, 9) for day in range(4, 25)]
    rows = [trip(day) for day in days for _ in range(40)] + [
        trip(datetime(2024, 3, 18, 3))
    ] * flood
    forecast = demand.forecast_hourly_demand(
        make_df(spark, rows), date(2024, 3, 25), days=1
    ).collect()
    expected = [40 if hour == 9 else 0 for hour in range(24)]
    assert [row.forecast_trips for row in forecast] == pytest.approx(expected)


def test_every_distinct_record_is_ranked_by_anomaly_score(spark, data_dir):
    rows = (
        queries.trip_anomaly_scores(spark, data_dir).orderBy("anomaly_rank").collect()
    )
    record_ids = {row["record_id"] for row in read_stored_rows(data_dir, "trip_feed")}
    assert sorted(row.record_id for row in rows) == sorted(record_ids)
    assert [row.anomaly_rank for row in rows] == list(range(1, len(rows) + 1))
    sort_keys = [(not row.is_alert, -row.anomaly_score, row.record_id) for row in rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("column", "fault", "reasons"),
    [
        ("trip_distance", "trip_distance * 1000", {"distance_for_route"}),
        ("fare_amount", "fare_amount * 10", {"fare_for_distance", "total_for_charges"}),
        (DROPOFF, f"{DROPOFF} + INTERVAL 2 HOURS", {"duration_for_distance"}),
        (
            "pickup_latitude",
            "pickup_latitude + 0.6",
            {"pickup_place", "distance_for_route"},
        ),
    ],
)
def test_detects_injected_anomalies_in_held_out_trips(
    spark, data_dirs, column, fault, reasons
):
    trips = read_trips(spark, data_dirs["sf0.1"])
    is_holdout = to_date(PICKUP) >= date(2024, 3, 25)
    model = anomalies.fit_anomaly_model(trips.where(~is_holdout))
    holdout_df = trips.where(is_holdout).dropna()
    clean = model.score(holdout_df).toPandas()
    corrupted = model.score(holdout_df.withColumn(column, expr(fault))).toPandas()
    scores = [*clean.anomaly_score, *corrupted.anomaly_score]
    assert reference_auc(scores, [False] * len(clean) + [True] * len(corrupted)) >= 0.9
    assert corrupted.main_reason.isin(reasons).mean() >= 0.9
