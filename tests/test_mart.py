"""Tests for merges, corrections and archiving on a published mart, including injected failures."""

from datetime import timedelta

import pytest

from tests.support import NOON, assert_same_rows, get_file_mtimes, make_df, trip
from tripmart.etl import load
from tripmart.etl.compact import VALUES_COLUMN, compact_members, expand_members
from tripmart.etl.editions import Edition
from tripmart.etl.star import (
    DATETIME,
    DIMENSIONS,
    FACT_TABLE,
    STAR_TABLES,
    read_star_from_folder,
)
from tripmart.etl.transform import revise_star, write_star
from tripmart.incremental import archive, star_corrections
from tripmart.mart import Mart
from tripmart.quality.integrity import require_integrity
from tripmart.schema import DROPOFF, TRIP_CORRECTIONS, TRIP_FEED
from tripmart.session import temporary_settings
from tripmart.sources.tables import append_rows

TODAY = NOON.date()
OLD = NOON - timedelta(91)
JUST_KEPT = NOON - timedelta(90)


def stop(*_):
    raise OSError("stopped")


def corrections(spark, *versions: tuple[int, int, float]):
    """Build corrections from (trip id, correction time in hours after noon, new amount) tuples."""
    rows = [
        trip(
            trip_id=trip_id,
            corrected_at=NOON + timedelta(hours=hours),
            total_amount=amount,
        )
        for trip_id, hours, amount in versions
    ]
    return make_df(spark, [row | {"payment_type": 4} for row in rows], TRIP_CORRECTIONS)


@pytest.fixture
def mart_of(spark, tmp_path, database):
    def build_mart(rows, **options) -> Mart:
        write_star(make_df(spark, rows), str(tmp_path / "mart"), **options)
        return Mart(spark, str(tmp_path / "mart"), database)

    return build_mart


def test_views_and_dashboard_reflect_merges_and_corrections(spark, mart_of):
    mart = mart_of([trip(), trip(None)], link_nulls=True)
    incoming = make_df(spark, [trip(total_amount=100.0)], TRIP_FEED)
    mart.update(incoming, corrections(spark, (0, 2, 20.0), (0, 1, 5.0), (7, 1, 3.0)))
    assert mart.table("tbl_analytics").count() == 4
    assert mart.table("vw_daily_kpis").first()[:4] == (TODAY, 3, 1, 123.0)
    assert mart.table("vw_hourly_kpis").first()[:3] == (12, 3, 123.0)
    assert (
        mart.dashboard_dataset().where("payment_type_name = 'Dispute'").first().trips
        == 2
    )

    def get_star_mtimes() -> dict:
        mtimes = get_file_mtimes(mart.folder).items()
        return {path: mtime for path, mtime in mtimes if "dashboard" not in path.parts}

    mtimes_before = get_star_mtimes()
    mart.update(incoming, corrections(spark, (0, 2, 20.0), (7, 0, 999.0)))
    assert get_star_mtimes() == mtimes_before

    mart.update(make_df(spark, [trip(None, minutes=3)], TRIP_FEED))
    assert mart.table(FACT_TABLE).where("datetime_id IS NOT NULL").count() == 5
    require_integrity(read_star_from_folder(spark, mart.folder))
    assert Edition(spark, mart.folder).expired_paths() == [
        f"{mart.folder}/{FACT_TABLE}"
    ]
    load.crawl(spark, mart.folder, mart.database)
    assert mart.table(FACT_TABLE).count() == 5


@pytest.mark.parametrize(
    ("owner", "step"), [(Edition, "publish"), (star_corrections, "append_rows")]
)
def test_failed_corrections_can_be_retried(spark, mart_of, monkeypatch, owner, step):
    mart_path = mart_of([trip(), trip()]).folder
    batch = corrections(spark, (1, 1, 5.0))
    with monkeypatch.context() as patch:
        patch.setattr(owner, step, stop)
        with pytest.raises(OSError, match="stopped"):
            star_corrections.apply_star_corrections(batch, mart_path)
    assert read_star_from_folder(spark, mart_path)(FACT_TABLE).count() == 2
    assert star_corrections.apply_star_corrections(batch, mart_path) == 1
    amounts = read_star_from_folder(spark, mart_path)(FACT_TABLE).select(
        "trip_id", "total_amount"
    )
    assert_same_rows(amounts, [(0, 13.3), (1, 5.0)])


def test_archive_retry_does_not_lose_or_duplicate_rows(
    spark, mart_of, tmp_path, monkeypatch
):
    old_trips = [trip(OLD, payment_type=2), trip(OLD + timedelta(microseconds=1))]
    mart_path = mart_of(
        [*old_trips, trip(JUST_KEPT), trip(OLD, **{DROPOFF: None})]
    ).folder
    expected = {
        table: read_star_from_folder(spark, mart_path)(table).collect()
        for table in STAR_TABLES
    }
    archive_path = str(tmp_path / "archive")

    def failing_append(df, path):
        is_fact = path.endswith(FACT_TABLE)
        return (
            stop(append_rows(df.limit(1), path)) if is_fact else append_rows(df, path)
        )

    with monkeypatch.context() as patch:
        patch.setattr(archive, "append_rows", failing_append)
        with pytest.raises(OSError, match="stopped"):
            archive.archive_trips(spark, mart_path, archive_path, TODAY)
    assert archive.archive_trips(spark, mart_path, archive_path, TODAY) == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert archive.archive_trips(spark, mart_path, archive_path, TODAY) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before

    stars = [
        read_star_from_folder(spark, star_path)
        for star_path in (mart_path, archive_path)
    ]
    for table, rows in expected.items():
        assert_same_rows({row for star in stars for row in star(table).collect()}, rows)
    assert sum(row.unused_members for row in require_integrity(stars[1]).collect()) == 0
    require_integrity(stars[0])
    counts = {
        FACT_TABLE: (2, 2, 0),
        "datetime_dim": (2, 2, 0),
        "payment_type_dim": (1, 2, 1),
    }
    counts = dict.fromkeys(DIMENSIONS, (1, 1, 1)) | counts
    assert_same_rows(
        archive.shared_rows(*stars), [(table, *row) for table, row in counts.items()]
    )


def test_archiving_does_not_shuffle_full_dimension_rows(
    spark, mart_of, tmp_path, monkeypatch
):
    rows = [
        trip(OLD),
        trip(OLD, 5, pickup_latitude=40.1),
        trip(OLD, 7, pickup_latitude=40.2),
    ]
    mart_path = mart_of([*rows, trip()]).folder
    archive_path = str(tmp_path / "archive")
    # Leave one datetime row and one location row unreferenced, as a correction would.
    revise_star(
        mart_path,
        {
            FACT_TABLE: read_star_from_folder(spark, mart_path)(FACT_TABLE).where(
                "trip_id != 2"
            )
        },
    )
    plans = []

    def capture_plan(table, df):
        if table in DIMENSIONS:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def spy_append(df, path):
        return append_rows(capture_plan(path.rpartition("/")[2], df), path)

    def spy_revise(star_folder, tables):
        revise_star(
            star_folder,
            {table: capture_plan(table, df) for table, df in tables.items()},
        )

    monkeypatch.setattr(archive, "append_rows", spy_append)
    monkeypatch.setattr(archive, "revise_star", spy_revise)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert archive.archive_trips(spark, mart_path, archive_path, TODAY) == 2

    stars = [
        read_star_from_folder(spark, star_path)
        for star_path in (mart_path, archive_path)
    ]
    points = [star("pickup_location_dim").select("pickup_latitude") for star in stars]
    assert_same_rows(points[0], [(40.2,), (40.75,)])
    assert_same_rows(points[1], [(40.1,), (40.75,)])
    assert [star(DATETIME.table).count() for star in stars] == [2, 2]
    assert len(plans) == 2 * len(DIMENSIONS) and not any(
        "Exchange" in plan for plan in plans
    )


def test_compact_members_stores_only_values_not_derivable_from_ids(spark):
    rows = [trip(), trip(OLD), trip(None), trip(NOON + timedelta(microseconds=1))]
    base = DATETIME.members(make_df(spark, rows))
    edited = base.replace(2023, 1999, "pick_year")
    extended = base.selectExpr("*", "1 AS shift")
    for members, id_only_count in ((base, 2), (edited, 1), (extended, 0)):
        compacted = compact_members(DATETIME, members)
        assert compacted.where(f"{VALUES_COLUMN} IS NULL").count() == id_only_count
        assert_same_rows(expand_members(DATETIME, compacted), members.collect())


def test_replayed_batch_does_not_reinsert_archived_trips(spark, mart_of, tmp_path):
    mart = mart_of([trip()])
    late_batch = make_df(spark, [trip(OLD)], TRIP_FEED)
    mart.update(late_batch)
    mart.archive(str(tmp_path / "archive"), TODAY)
    mart.update(late_batch)
    assert [row.metric_date for row in mart.table("vw_daily_kpis").collect()] == [TODAY]
