"""Test the scoring, failure handling and persisted outputs of the data quality jobs."""

import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import NOON, assert_same_rows, make_df, trip
from tripmart.etl.star import DIMENSIONS, FACT_TABLE, build_fact
from tripmart.quality import checks, deliveries, drift, integrity, profiles, rules
from tripmart.quality.quarantine import quarantine
from tripmart.quality.report import QualityFailure, assess_quality
from tripmart.schema import TRIP_FEED
from tripmart.sources.datasets import read_trips


def build_star_tables(spark, rows) -> dict:
    trips_df = make_df(spark, rows)
    dimensions = {
        table: dimension.members(trips_df) for table, dimension in DIMENSIONS.items()
    }
    return dimensions | {FACT_TABLE: build_fact(trips_df)}


def build_star_with_refunds(spark, refund_count: int):
    """Return a table reader for a 100-trip star schema where each refund violates two rules."""
    rows = [trip(total_amount=-5.0, fare_amount=-5.0)] * refund_count + [trip()] * (
        100 - refund_count
    )
    return build_star_tables(spark, rows).__getitem__


@pytest.mark.parametrize(
    ("refunds", "score", "status"),
    [
        (0, 100.0, "PASS"),
        (12, 95.2, "PASS"),
        (13, 94.8, "WARNING"),
        (50, 80.0, "WARNING"),
    ],
)
def test_pass_and_warning_statuses_do_not_raise(
    spark, tmp_path, refunds, score, status
):
    report = assess_quality(
        spark, build_star_with_refunds(spark, refunds), str(tmp_path)
    )
    assert (report.score, report.status) == (score, status)


def test_quality_failure_is_raised_after_report_is_saved(spark, tmp_path):
    with pytest.raises(QualityFailure, match="79.6"):
        assess_quality(spark, build_star_with_refunds(spark, 51), str(tmp_path))
    (path,) = tmp_path.glob("*.json")
    report = json.loads(path.read_text())
    assert report["timestamp"][:10].replace("-", "") in path.name
    assert (report["overall_score"], report["status"]) == (79.6, "FAIL")
    assert report["checks"][3] == {
        "check": "revenue_validation",
        "type": "validation",
        "status": "FAIL",
        "score": -2.0,
        "details": {
            "total_rows": 100,
            "negative_revenue": 51,
            "high_revenue_outliers": 0,
            "negative_fare": 51,
        },
        "error": None,
    }
    assert report["profile"] == {
        "total_trips": 100,
        "total_revenue": 396.7,
        "avg_revenue": 3.97,
        "min_revenue": -5.0,
        "max_revenue": 13.3,
        "avg_tip": 2.0,
        "avg_distance": 2.5,
    }


def test_errored_checks_score_zero_without_affecting_other_checks(spark, tmp_path):
    tables = build_star_tables(spark, [trip()])
    tables[FACT_TABLE] = tables[FACT_TABLE].drop("trip_id")
    del tables["trip_distance_dim"]
    report = assess_quality(spark, tables.__getitem__, str(tmp_path), strict=False)
    assert [
        (result.score, result.status, bool(result.error)) for result in report.results
    ] == [
        (0, "FAIL", True),
        (100, "PASS", False),
        (0, "FAIL", True),
        (100, "PASS", False),
        (0, "FAIL", True),
    ]
    assert (report.score, report.status) == (40.0, "FAIL")


def test_each_check_type_has_its_own_threshold(spark):
    df = spark.range(100).selectExpr(
        "greatest(id, 1) AS id", "IF(id < 5, NULL, id) AS x"
    )
    boundary_checks = [
        checks.not_null_check("five nulls", "rows", ["x"]),
        checks.uniqueness_check("one repeat", "rows", "id"),
        checks.validation_check("one too large", "rows", {"large": "x > 98"}),
        checks.validation_check("two too large", "rows", {"large": "x > 97"}),
    ]
    results = checks.run_checks(spark, lambda _: df, boundary_checks)
    assert [result.status for result in results] == ["PASS", "FAIL", "PASS", "FAIL"]


def test_orphans_and_duplicate_ids_are_counted_and_fail_integrity_check(spark):
    tables = build_star_tables(
        spark, [trip(), trip(), trip(payment_type=2), trip(payment_type=None)]
    )
    tables["payment_type_dim"] = tables["payment_type_dim"].where(
        "payment_type_id != 1"
    )
    tables["rate_code_dim"] = tables["rate_code_dim"].union(tables["rate_code_dim"])
    counts = {
        row[0]: row[1:]
        for row in integrity.reference_counts(tables.__getitem__).collect()
    }
    assert counts["payment_type_dim"] == (2, 1, 1, 2, 0, 1)
    assert counts["rate_code_dim"] == (2, 0, 4, 0, 1, 0)
    with pytest.raises(QualityFailure, match="rate_code_dim.*payment_type_dim"):
        integrity.require_integrity(tables.__getitem__)


def test_reconciliation_detects_changed_values_and_missing_or_extra_trips(spark):
    trips_df = make_df(spark, [trip(), trip(), trip()])
    view_df = trips_df.selectExpr(
        "trip_id + 1 AS trip_id", "IF(trip_id = 0, 9.0D, extra) AS extra"
    )
    counts = {
        row[0]: row[1:] for row in integrity.reconcile(trips_df, view_df).collect()
    }
    assert counts == {"trip_id": (2, 1, 1), "extra": (1, 1, 2)}


def test_reconciliation_joins_duplicate_ids_but_not_null_ids(spark):
    rows = [
        trip(trip_id=1),
        trip(trip_id=1, extra=9.0),
        *[trip(trip_id=2)] * 2,
        trip(trip_id=None),
    ]
    trips_df = make_df(spark, rows)
    counts_df = integrity.reconcile(trips_df, trips_df.select("trip_id", "extra"))
    assert_same_rows(counts_df, [("trip_id", 10, 0, 0), ("extra", 6, 1, 3)])


def test_quarantine_is_idempotent_and_writes_each_trip_to_one_output(
    spark, data_dirs, tmp_path
):
    trips_df = read_trips(spark, data_dirs["awkward"])
    for _ in range(2):
        quarantined_df = quarantine(
            trips_df, str(tmp_path / "accepted"), str(tmp_path / "faulty")
        )
    combined_df = spark.read.parquet(str(tmp_path / "accepted")).union(
        quarantined_df.drop("reasons")
    )
    assert (
        combined_df.orderBy("trip_id").collect()
        == trips_df.orderBy("trip_id").collect()
    )
    assert quarantined_df.where(col("reasons") == "").isEmpty()


def test_drift_flags_wrong_units_and_null_amounts_but_ignores_small_batches(spark):
    rng = random.Random(5)

    def make_records(count: int, units_per_mile: float = 1, **overrides) -> list[dict]:
        distances = [
            rng.lognormvariate(0.5, 0.7) * units_per_mile for _ in range(count)
        ]
        return [
            trip(arrived_at=NOON, trip_distance=distance, **overrides)
            for distance in distances
        ]

    feed = [
        *make_records(1000, vendorid=1),
        *make_records(1000, 1.609, vendorid=2),
        *make_records(1000, vendorid=3, total_amount=None),
        *make_records(3, 1000, vendorid=4),
    ]
    drift_df = drift.delivery_drift(
        make_df(spark, make_records(3000)), make_df(spark, feed, TRIP_FEED)
    )
    drifted = drift_df.where("has_drifted").select("vendorid", "measure").collect()
    assert sorted(map(tuple, drifted)) == [(2, "trip_distance"), (3, "total_amount")]


def test_gaps_extend_to_period_boundaries_and_clock_reset_creates_no_gap(spark):
    days_by_vendor = {1: [*range(1, 5), *range(7, 31)], 2: range(3, 11)}
    rows = [
        trip(datetime(2024, 1, day), vendorid=v)
        for v in days_by_vendor
        for day in days_by_vendor[v]
    ]
    trips_df = make_df(spark, [*rows, *[trip(datetime(2001, 1, 1))] * 99])
    clock_reset_row = (
        1,
        "stray_date",
        date(2001, 1, 1),
        date(2001, 1, 1),
        1,
        99,
        None,
        None,
    )
    assert_same_rows(
        deliveries.find_calendar_gaps(trips_df),
        [
            clock_reset_row,
            (1, "gap", date(2024, 1, 5), date(2024, 1, 6), 2, 0, 1, 1),
            (2, "gap", date(2024, 1, 1), date(2024, 1, 2), 2, 0, None, 1),
            (2, "gap", date(2024, 1, 11), date(2024, 1, 30), 20, 0, 1, None),
        ],
    )
    jan_feb_gaps_df = deliveries.find_calendar_gaps(
        trips_df, (date(2024, 1, 1), date(2024, 2, 29))
    )
    assert sorted(row.days for row in jan_feb_gaps_df.collect()) == [1, 2, 2, 30, 50]


def test_lateness_statistics_by_vendor(spark):
    dropoff = NOON + timedelta(minutes=10)
    rows = [
        trip(arrived_at=dropoff + timedelta(minutes=delay))
        for delay in (-5, 0, 10, 60, 160)
    ]
    lateness_df = deliveries.lateness_by_vendor(make_df(spark, rows, TRIP_FEED))
    assert_same_rows(lateness_df, [(1, 5, 1, 20.0, 10.0, 140.0, 156.0, 160.0)])


def test_consistency_violations_are_counted_per_rule(spark):
    invalid_cases = [
        {"total_amount": 13.31},
        {"minutes": 0},
        {"minutes": 721},
        {"trip_distance": 17.0},
        {"payment_type": 2},
        {"ratecodeid": 99},
        {"payment_type": 0, "store_and_fwd_flag": "y"},
    ]
    valid_cases = [{}, {"minutes": 720}, {"trip_distance": 16.0, "extra": None}]
    trips_df = make_df(
        spark, [trip(**overrides) for overrides in invalid_cases + valid_cases]
    )
    expected = [(name, 10, 1, 90.0) for name in rules.CONSISTENCY_RULES]
    violations_df = profiles.rule_violations(trips_df, rules.CONSISTENCY_RULES)
    assert_same_rows(violations_df, [*expected, ("any_violation", 10, 7, 30.0)])
