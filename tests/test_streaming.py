"""Tests for streaming queries across micro-batches, restarts and injected failures."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    assert_same_rows,
    run_duckdb,
    read_stored_rows,
    trip,
    write_parquet,
)
from tripmart.crosscheck import get_expected_sql
from tripmart.etl.extract import read_extracted
from tripmart.operators.outliers import OutlierBounds
from tripmart.schema import TRIP_FEED
from tripmart.sources.streams import feed_stream
from tripmart.sources.versioned import VersionedTable
from tripmart.streaming import ingest, monitors, queries


def record(record_id: int, arrival_minutes: float, pickup=NOON, **overrides) -> dict:
    arrived_at = NOON + timedelta(minutes=arrival_minutes)
    return trip(pickup, record_id=record_id, arrived_at=arrived_at, **overrides)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Write records to one input file, then run a stream from its checkpoint until caught up."""
    file_ids = count()

    def run(start, *records):
        if records:
            write_parquet(
                tmp_path / "inbox" / f"{next(file_ids)}.parquet", records, TRIP_FEED
            )
        start(feed_stream(spark, str(tmp_path / "inbox")), folder).awaitTermination()

    return run


@pytest.fixture
def deliver_and_stop(deliver, monkeypatch):
    """Like ``deliver``, but fail the stream right after the given write function returns."""

    def run(target, function_name: str, start, *records):
        original_write = getattr(target, function_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(target, function_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                deliver(start, *records)

    return run


def test_validated_ingest_writes_each_trip_exactly_once(
    spark, folder, deliver, deliver_and_stop
):
    start = ingest.start_validated_ingest
    valid = record(1, 15)
    invalid = record(2, 15, total_amount=-1.0, trip_distance=101.0)
    deliver_and_stop(ingest, "append_new_trips", start, valid, invalid)
    deliver(start)
    late_arrival = {"arrived_at": NOON + timedelta(days=40), "record_id": 3}
    deliver(
        start,
        valid | late_arrival,
        invalid | late_arrival,
        record(4, 9, trip_distance=None),
    )

    accepted = read_extracted(spark, f"{folder}/accepted").collect()
    assert len(accepted) == len({row.trip_id for row in accepted}) == 2
    quarantined = spark.read.parquet(f"{folder}/quarantined").collect()
    assert [row.reasons for row in quarantined] == ["negative_revenue,extreme_distance"]


def test_alerts_deduplicate_by_record_not_by_trip(
    spark, folder, deliver, deliver_and_stop
):
    def start(feed, folder):
        return ingest.start_outlier_alerts(feed, OutlierBounds(0, 100), folder)

    high = record(1, 15, total_amount=100.01)
    low = record(2, 15, None, total_amount=-0.01)
    deliver_and_stop(
        ingest, "append_unseen", start, high, high, record(3, 15, total_amount=100.0)
    )
    deliver(start, low, high, high | {"record_id": 4}, record(5, 15, total_amount=None))
    deliver(start, low)
    assert_same_rows(
        ingest.read_alerts(spark, folder).select("record_id", "outlier_type"),
        [(1, "High Outlier"), (2, "Low Outlier"), (4, "High Outlier")],
    )


def test_hourly_kpis_count_only_on_time_records(
    spark, folder, deliver, deliver_and_stop
):
    start = monitors.start_hourly_kpis
    next_year = NOON + timedelta(days=366)
    next_hour = NOON + timedelta(minutes=119)
    deliver(start, record(1, 0), record(2, 5, next_year), record(3, 119, next_hour))
    before_cutoff = record(4, 119.99, total_amount=1.0)
    duplicate = record(5, 119.99)
    deliver_and_stop(VersionedTable, "upsert", start, before_cutoff, duplicate)
    deliver(start, record(6, 120, total_amount=2.0))
    assert_same_rows(
        monitors.hourly_table(spark, folder).read(),
        [
            (NOON, 2, 14.3, 7.15, 4.0, 2.5),
            (NOON + timedelta(hours=1), 1, 13.3, 13.3, 2.0, 2.5),
        ],
    )


def test_dispute_windows_count_each_record_once(
    spark, folder, deliver, deliver_and_stop
):
    start = monitors.start_dispute_monitor
    dispute = record(1, 0, payment_type=4, vendorid=None)
    deliver_and_stop(VersionedTable, "upsert", start, dispute, dispute)
    deliver(start, dispute, record(2, 6 * 60, None, payment_type=None, vendorid=None))
    expected = {
        -18: (1, 1, 100.0),
        **dict.fromkeys((-12, -6, 0), (2, 1, 50.0)),
        6: (1, 0, 0.0),
    }
    assert_same_rows(
        monitors.dispute_table(spark, folder).read(),
        [
            (NOON + timedelta(hours=hours), None, *row)
            for hours, row in expected.items()
        ],
    )


def test_signed_zeros_deduplicate_and_ledger_omits_unused_columns(
    spark, folder, deliver
):
    deliver(monitors.start_hourly_kpis, record(1, 15), record(2, 15, tolls_amount=-0.0))
    deliver(monitors.start_hourly_kpis, record(3, 16, tolls_amount=-0.0))
    assert_same_rows(
        monitors.hourly_table(spark, folder).read(), [(NOON, 1, 13.3, 13.3, 2.0, 2.5)]
    )
    assert "tolls_amount" not in spark.read.parquet(f"{folder}/hourly/ledger").columns


def test_out_of_order_record_is_counted_after_restart(
    spark, folder, deliver, deliver_and_stop
):
    start = monitors.start_dispute_monitor
    deliver(start, record(1, 0), record(2, 5000))
    deliver_and_stop(monitors, "append_unseen", start, record(1, 0), record(9, 0))
    deliver(start)
    windows = (
        monitors.dispute_table(spark, folder).read().orderBy("period_start").collect()
    )
    assert [row.records for row in windows] == [2] * 4 + [1] * 4


def test_running_monitor_processes_new_files(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    feed = feed_stream(spark, str(tmp_path / "inbox"))
    stream = monitors.start_dispute_monitor(feed, folder, interval="100 milliseconds")
    try:
        for week in range(4):
            records = [record(100 * week + n, week * 7 * 24 * 60) for n in range(10)]
            write_parquet(tmp_path / "upload", records, TRIP_FEED)
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{week}.parquet")
            stream.processAllAvailable()
    finally:
        stream.stop()
    windows = monitors.dispute_table(spark, folder).read().collect()
    assert [row.records for row in windows] == [10] * 16


@pytest.mark.parametrize(
    ("query", "start", "table"),
    [
        (queries.stream_hourly_kpis, monitors.start_hourly_kpis, monitors.hourly_table),
        (
            queries.stream_dispute_monitor,
            monitors.start_dispute_monitor,
            monitors.dispute_table,
        ),
    ],
)
def test_out_of_order_micro_batches_match_single_batch_result(
    spark, data_dirs, tmp_path, folder, query, start, table
):
    records = read_stored_rows(data_dirs["awkward"], "trip_feed")
    for file_id in range(4):
        write_parquet(
            tmp_path / "inbox" / f"{file_id}.parquet", records[file_id::4], TRIP_FEED
        )
    stream = start(feed_stream(spark, str(tmp_path / "inbox"), batch_bytes=1), folder)
    stream.awaitTermination()
    assert len(stream.recentProgress) == 4
    _, expected = run_duckdb(get_expected_sql(query), data_dirs["awkward"])
    assert_same_rows(table(spark, folder).read(), expected)
