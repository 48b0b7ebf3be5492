"""Tests for incremental jobs under replays, out-of-order batches and injected failures."""

import os
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    NOON,
    assert_same_rows,
    make_csv_line,
    get_file_mtimes,
    make_df,
    trip,
    write_csv,
)
from tripmart.etl.extract import extract, read_extracted
from tripmart.etl.star import FACT_TABLE, read_star_from_folder
from tripmart.etl.transform import transform
from tripmart.functions.trips import pickup_date
from tripmart.incremental import file_ingest, ledger, star_merge
from tripmart.incremental.corrections import CorrectableTrips
from tripmart.incremental.daily_kpis import DailyKpiTable
from tripmart.incremental.history import as_of, build_version_history
from tripmart.incremental.ledger import append_new_trips
from tripmart.incremental.loads import split_by_time
from tripmart.quality.integrity import require_integrity
from tripmart.schema import PICKUP, TRIP_CORRECTIONS, TRIP_FEED, TRIP_RECORD
from tripmart.sources.dated import count_rows_by_date
from tripmart.sources.locations import Location
from tripmart.sources.tables import append_rows

NEXT_DAY = NOON + timedelta(days=1)


def stop(*_):
    raise OSError("stopped")


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a function that ingests files and returns summaries and trip ids sorted by `extra`."""

    def run_ingest():
        paths = [str(tmp_path / name) for name in ("landing", "table", "checkpoint")]
        summaries = file_ingest.ingest_new_files(spark, *paths)
        stored = read_extracted(spark, paths[1]).select("extra", "trip_id")
        return summaries, sorted(stored.collect())

    return run_ingest


def test_ingest_reads_each_file_once_and_preserves_existing_ids(ingest, tmp_path):
    write_csv(
        tmp_path / "landing/a/first.csv",
        [make_csv_line(extra=1), make_csv_line(extra=2)],
    )
    _, initial_rows = ingest()

    lines = [make_csv_line(extra="2.0"), make_csv_line(extra=3), "cut"]
    late_file = write_csv(tmp_path / "landing/b/late.csv", lines)
    os.utime(late_file, (0, NOON.timestamp()))
    (summary,), final_rows = ingest()
    assert (summary.valid_lines, summary.new_trips, summary.rejected_lines) == (2, 1, 1)
    assert (
        final_rows[:2] == initial_rows and len({row.trip_id for row in final_rows}) == 3
    )

    mtimes_before = get_file_mtimes(tmp_path / "table")
    assert ingest() == ([], final_rows)
    assert get_file_mtimes(tmp_path / "table") == mtimes_before


def test_ingest_appends_to_table_written_by_batch_extract(spark, ingest, tmp_path):
    extract(
        spark,
        write_csv(tmp_path / "old.csv", [make_csv_line(extra=1)]),
        str(tmp_path / "table"),
    )
    write_csv(
        tmp_path / "landing/new.csv", [make_csv_line(extra=1), make_csv_line(extra=2)]
    )
    assert [row.extra for row in ingest()[1]] == [1, 2]


@pytest.mark.parametrize(("by_header", "latitude"), [(True, 40.75), (False, -73.98)])
def test_ingest_maps_columns_by_header_or_warns_on_mismatch(
    spark, tmp_path, caplog, by_header, latitude
):
    header = HEADER.replace(
        "pickup_longitude,pickup_latitude", "pickup_latitude,pickup_longitude"
    )
    line = make_csv_line(pickup_longitude=40.75, pickup_latitude=-73.98)
    write_csv(tmp_path / "landing/usual.csv", [make_csv_line(pickup_latitude=41.0)])
    (tmp_path / "landing/swapped.csv").write_text(f"{header}\n{line}\n")
    paths = [str(tmp_path / name) for name in ("landing", "table", "checkpoint")]
    file_ingest.ingest_new_files(spark, *paths, by_header=by_header)
    stored = read_extracted(spark, paths[1]).select("pickup_latitude")
    assert_same_rows(stored, [(41.0,), (latitude,)])
    assert ("headers differ" in caplog.text) != by_header


def test_ingest_recovers_from_partially_written_batch(ingest, tmp_path, monkeypatch):
    write_csv(tmp_path / "landing/week.csv", [make_csv_line(extra=n) for n in range(4)])
    with monkeypatch.context() as patch:
        patch.setattr(
            file_ingest,
            "append_new_trips",
            lambda trips, *args: stop(
                append_new_trips(trips.where("extra < 2"), *args)
            ),
        )
        with pytest.raises(StreamingQueryException, match="stopped"):
            ingest()
    (summary,), stored = ingest()
    assert summary.new_trips == 2 and [row.extra for row in stored] == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("broadcast_rows", "compared"), [(0, 30), (2, 21), (5, 12), (99, 3)]
)
def test_duplicates_are_detected_at_any_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_rows, compared
):
    monkeypatch.setattr(ledger, "BROADCAST_ROWS", broadcast_rows)
    history = [
        trip(day, extra=float(n)) for day in (NOON, None, NEXT_DAY) for n in range(10)
    ]
    append_new_trips(make_df(spark, history, TRIP_RECORD), str(tmp_path))

    extras = {
        NOON: [-0.0, 20.0],
        None: [1.0, 1.0, 20.0],
        NEXT_DAY: [2.0, 20.0, 20.0, 21.0],
    }
    records = [trip(day, extra=extra) for day in extras for extra in extras[day]]
    incoming = make_df(spark, records, TRIP_RECORD)
    stored = read_extracted(spark, str(tmp_path))
    counts = count_rows_by_date(incoming, pickup_date())
    assert (
        ledger.find_duplicate_candidates(
            stored, incoming, TRIP_RECORD.names, counts
        ).count()
        == compared
    )
    assert append_new_trips(incoming, str(tmp_path)).new_trips == 4


@pytest.fixture
def mart(spark, tmp_path) -> str:
    """Build a star schema from a single extracted trip and return its path."""
    extract(
        spark,
        write_csv(tmp_path / "raw.csv", [make_csv_line()]),
        str(tmp_path / "extracted"),
    )
    transform(spark, str(tmp_path / "extracted"), str(tmp_path / "mart"))
    return str(tmp_path / "mart")


def make_incoming_trips(spark):
    """Build a batch including a duplicate of the mart's trip and two facts differing only by id."""
    records = [
        trip(),
        trip(None, minutes=1),
        trip(None, minutes=2),
        trip(NEXT_DAY, payment_type=9),
    ]
    return make_df(spark, records * 2, TRIP_FEED)


def assert_merged(spark, mart_path: str) -> None:
    star = read_star_from_folder(spark, mart_path)
    require_integrity(star)
    assert (
        star(FACT_TABLE).count()
        == star(FACT_TABLE).select("trip_id").distinct().count()
        == 5
    )
    assert (star("datetime_dim").count(), star("payment_type_dim").count()) == (4, 2)


def test_merge_is_append_only_and_idempotent(spark, mart):
    mtimes_before = get_file_mtimes(mart)
    assert star_merge.merge_into_star(make_incoming_trips(spark), mart)[FACT_TABLE] == 4
    assert set(
        star_merge.merge_into_star(make_incoming_trips(spark), mart).values()
    ) == {0}
    assert mtimes_before.items() <= get_file_mtimes(mart).items()
    assert_merged(spark, mart)


def test_merge_after_rebuild_preserves_all_trips(spark, tmp_path):
    extracted_path = str(tmp_path / "extracted")
    mart_path = str(tmp_path / "mart")
    incoming = make_df(spark, [trip(extra=-1.0 - n) for n in range(1000)], TRIP_FEED)
    for size in (1000, 30_000):
        raw_path = write_csv(
            tmp_path / "raw.csv", [make_csv_line(extra=n) for n in range(size)]
        )
        extract(spark, raw_path, extracted_path)
        transform(spark, extracted_path, mart_path)
        star_merge.merge_into_star(incoming, mart_path)
    ids = read_star_from_folder(spark, mart_path)(FACT_TABLE).select("trip_id")
    assert ids.count() == ids.distinct().count() == 31_000


def test_merge_inherits_link_nulls_from_existing_star(spark, mart, tmp_path):
    transform(spark, str(tmp_path / "extracted"), mart, [FACT_TABLE], link_nulls=True)
    star_merge.merge_into_star(make_incoming_trips(spark), mart)
    assert (
        read_star_from_folder(spark, mart)(FACT_TABLE)
        .where("datetime_id IS NULL")
        .isEmpty()
    )
    assert_merged(spark, mart)


@pytest.mark.parametrize("torn_table", ["datetime_dim", FACT_TABLE])
def test_failed_merge_leaves_no_orphans_and_can_be_retried(
    spark, mart, monkeypatch, torn_table
):
    def failing_append(df, path):
        if path.endswith(torn_table):
            stop(append_rows(df.limit(1), path))
        return append_rows(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(star_merge, "append_rows", failing_append)
        with pytest.raises(OSError, match="stopped"):
            star_merge.merge_into_star(make_incoming_trips(spark), mart)
    require_integrity(read_star_from_folder(spark, mart))
    star_merge.merge_into_star(make_incoming_trips(spark), mart)
    assert_merged(spark, mart)


def test_ingest_retry_syncs_star_after_failure(spark, mart, tmp_path, monkeypatch):
    write_csv(
        tmp_path / "landing/new.csv",
        [make_csv_line(), make_csv_line(trip(NEXT_DAY, payment_type=2))],
    )
    paths = [str(tmp_path / name) for name in ("landing", "extracted", "checkpoint")]
    with monkeypatch.context() as patch:
        patch.setattr(file_ingest, "catch_up_star", stop)
        with pytest.raises(StreamingQueryException, match="stopped"):
            file_ingest.ingest_new_files(spark, *paths, mart)
    file_ingest.ingest_new_files(spark, *paths, mart)

    rebuilt_path = str(tmp_path / "rebuilt")
    for table in transform(spark, paths[1], rebuilt_path):
        expected = read_star_from_folder(spark, rebuilt_path)(table).collect()
        assert_same_rows(read_star_from_folder(spark, mart)(table), expected)
    assert read_star_from_folder(spark, mart)(FACT_TABLE).count() == 2


def make_correction(correction_id: int, trip_id: int, hours: int, pickup=NOON) -> dict:
    corrected_at = NOON + timedelta(hours=hours)
    return trip(
        pickup, correction_id=correction_id, trip_id=trip_id, corrected_at=corrected_at
    )


CORRECTION_BATCHES = (
    [
        make_correction(9, trip_id=0, hours=1),
        make_correction(5, trip_id=7, hours=1, pickup=None),
    ],
    [
        make_correction(1, trip_id=0, hours=2, pickup=None),
        make_correction(4, trip_id=7, hours=3),
    ],
    [make_correction(2, trip_id=0, hours=2, pickup=NEXT_DAY)] * 2,
)


@pytest.mark.parametrize("order", list(permutations(range(3))), ids=str)
def test_latest_correction_wins_regardless_of_batch_order(spark, tmp_path, order):
    table = CorrectableTrips(spark, str(tmp_path))
    table.store(make_df(spark, [trip(NOON - timedelta(9)), trip()]))
    for batch_index in order:
        table.apply(make_df(spark, CORRECTION_BATCHES[batch_index], TRIP_CORRECTIONS))
        if batch_index == 1:
            table.compact()
    assert_same_rows(
        table.read().select("trip_id", PICKUP, "row_state", "correction_id"),
        [
            (0, NEXT_DAY, "updated", 2),
            (1, NOON, "unchanged", None),
            (7, NOON, "inserted", 4),
        ],
    )


def test_version_history_supports_point_in_time_queries(spark):
    corrections = make_df(
        spark, [row for batch in CORRECTION_BATCHES for row in batch], TRIP_CORRECTIONS
    )
    history = build_version_history(
        make_df(spark, [trip(NOON - timedelta(9))]), corrections
    )
    for hours, expected in {
        0: [(0, NOON - timedelta(9))],
        1: [(0, NOON), (7, None)],
        2: [(0, NEXT_DAY), (7, None)],
        9: [(0, NEXT_DAY), (7, NOON)],
    }.items():
        trips = as_of(history, NOON + timedelta(hours=hours))
        assert_same_rows(trips.select("trip_id", PICKUP), expected)


def test_corrections_are_idempotent_and_do_not_rewrite_base_files(spark, tmp_path):
    table = CorrectableTrips(spark, str(tmp_path))
    table.store(make_df(spark, [trip(), trip(NEXT_DAY)]))
    batch = make_df(spark, CORRECTION_BATCHES[0], TRIP_CORRECTIONS)
    base_mtimes = get_file_mtimes(tmp_path)
    table.apply(batch)
    mtimes = get_file_mtimes(tmp_path)
    table.apply(batch)
    assert (
        get_file_mtimes(tmp_path) == mtimes
        and get_file_mtimes(tmp_path / "data") == base_mtimes
    )


def test_compaction_preserves_rows_even_on_failure(spark, tmp_path, monkeypatch):
    table = CorrectableTrips(spark, str(tmp_path))
    table.store(make_df(spark, [trip(), trip(NEXT_DAY)]))
    table.apply(make_df(spark, CORRECTION_BATCHES[1], TRIP_CORRECTIONS))
    expected = table.read().collect()
    with monkeypatch.context() as patch:
        patch.setattr(Location, "publish_text", stop)
        with pytest.raises(OSError, match="stopped"):
            table.compact()
    assert_same_rows(table.read(), expected)

    table.compact()
    assert_same_rows(table.table.read(), expected)
    assert not any("pending" in name for name in table.read().inputFiles())
    assert len(list(tmp_path.glob(f"data/*/period={NEXT_DAY.date()}"))) == 1


def test_daily_kpis_include_late_trips_and_ignore_duplicates(
    spark, tmp_path, monkeypatch
):
    table = DailyKpiTable(spark, str(tmp_path))
    table.build(make_df(spark, [trip(), trip(), trip(NEXT_DAY)]))
    batch = make_df(
        spark,
        [trip(), trip(vendorid=2, total_amount=None), trip(None)] * 2,
        TRIP_RECORD,
    )
    with monkeypatch.context() as patch:
        patch.setattr(Location, "publish_text", stop)
        with pytest.raises(OSError, match="stopped"):
            table.refresh(batch)
    for _ in range(2):
        table.refresh(batch)
        assert_same_rows(
            table.read(),
            [
                (NOON.date(), 4, 2, 39.9, 13.3, 8.0, True),
                (NEXT_DAY.date(), 1, 1, 13.3, 13.3, 2.0, False),
            ],
        )


@pytest.mark.parametrize("count", [4, 10])
def test_split_by_time_returns_ordered_batches_covering_all_rows(spark, count):
    times = [NOON + timedelta(microseconds=n // 3) for n in range(90)]
    feed = make_df(spark, [{"arrived_at": time} for time in reversed(times)], TRIP_FEED)
    batch_dfs = split_by_time(feed, "arrived_at", count)
    batches = [sorted(row.arrived_at for row in df.collect()) for df in batch_dfs]
    assert len(batches) == count and all(batches)
    assert [time for batch in batches for time in batch] == times
