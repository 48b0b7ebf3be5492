"""Tests for table storage, exports and the shared working directory."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, date_add, expr, lit, spark_partition_id, when

from tests.support import NOON, assert_same_rows, make_df, trip
from tripmart import workspace
from tripmart.schema import TRIPS
from tripmart.session import build_session, run_concurrently, temporary_settings
from tripmart.sources import dated, exports, tables
from tripmart.sources.datasets import read_trips
from tripmart.sources.locations import Location
from tripmart.sources.versioned import VersionedTable, expired_paths

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def test_read_by_date_prunes_partitions(spark, tmp_path):
    trips_df = make_df(
        spark, [trip(NOON + timedelta(day)) for day in range(4)] + [trip(None)]
    )
    dated.write_by_date(trips_df, str(tmp_path))
    # Corrupt a file outside the date range so the query fails if its partition is scanned.
    next(tmp_path.glob("pickup_date=2024-01-10/part-*")).write_text("not Parquet")
    actual = dated.read_by_date(
        spark, str(tmp_path), TRIPS, date(2024, 1, 11), date(2024, 1, 12)
    )
    assert sorted(row.trip_id for row in actual.collect()) == [1, 2]


@pytest.mark.parametrize("flooded", [JANUARY, None])
def test_repartition_by_date_splits_only_skewed_dates(spark, flooded):
    other_day = date_add(lit(FEBRUARY), expr("int(id % 200)"))
    day = when(col("id") % 3 == 0, flooded).otherwise(other_day)
    df = spark.range(600_000).withColumn("day", day)
    partitioned_df = dated.repartition_by_date(
        df, "day", dated.count_rows_by_date(df, day), ["id"]
    )
    counts = (
        partitioned_df.groupBy("day", spark_partition_id().alias("task"))
        .count()
        .toPandas()
    )
    assert counts["count"].sum() == 600_000
    assert counts.groupby("task")["count"].sum().max() < 1.05 * 600_000 / 8
    assert sum(day not in (JANUARY, None) for day in counts.day) == 200


def test_write_by_date_drops_old_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in range(2):
            dated.write_by_date(
                make_df(spark, [trip(NOON + timedelta(day))]), str(tmp_path)
            )
    assert dated.read_by_date(spark, str(tmp_path), TRIPS).count() == 1


@pytest.mark.parametrize("replace", [tables.write_table, exports.export_csv])
@pytest.mark.parametrize("target", ["home", "home/notes", "home/notes/plan.txt"])
def test_overwrite_rejects_non_table_paths(spark, tmp_path, replace, target):
    unrelated_file = tmp_path / "home/notes/plan.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(tables.UnsafeOutput, match="is not a table"):
        replace(spark.range(1), str(tmp_path / target))
    assert unrelated_file.read_text() == "keep me"


def test_overwrites_table_without_success_marker(spark, tmp_path):
    dated.write_by_date(make_df(spark, [trip(), trip()]), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    assert dated.write_by_date(make_df(spark, [trip()]), str(tmp_path)) == 1


def test_append_does_not_commit_task_output_from_killed_job(spark, tmp_path):
    stale_task_dir = tmp_path / "_temporary/0/task_202401010000_0001_m_000000"
    spark.range(100, 103).write.parquet(str(stale_task_dir))
    assert tables.append_rows(spark.range(2), str(tmp_path)) == 2
    assert tables.read_table(spark, str(tmp_path)).count() == 2


def test_csv_export_round_trips_after_rerun(spark, data_dirs, tmp_path):
    edge_case = trip(
        trip_id=-1, extra=0.1 + 0.2, mta_tax=1e-9, store_and_fwd_flag='a,"b"\\'
    )
    trips_df = read_trips(spark, data_dirs["awkward"]).union(
        make_df(spark, [edge_case])
    )
    for _ in range(2):
        assert exports.export_csv(trips_df, str(tmp_path)) == trips_df.count()
    exported_df = exports.read_export(spark, str(tmp_path), trips_df.schema)
    assert (
        exported_df.orderBy("trip_id").collect()
        == trips_df.orderBy("trip_id").collect()
    )


@pytest.fixture
def monthly(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "day date, n int", ["day"], "trunc(day, 'month')"
    )
    table.replace(
        tables.create_small_dataframe(
            spark, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)], table.schema
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, monthly
):
    snapshot_df = monthly.read()
    updates = [(None, 4), (FEBRUARY + timedelta(1), 5)]
    monthly.upsert(tables.create_small_dataframe(spark, updates, monthly.schema))
    assert_same_rows(monthly.read(), [(JANUARY, 1), (FEBRUARY, 2), *updates])
    assert_same_rows(snapshot_df, [(JANUARY, 1), (FEBRUARY, 2), (None, 3)])
    (shared_file,) = set(snapshot_df.inputFiles()) & set(monthly.read().inputFiles())
    assert "period=2024-01-01" in shared_file
    *expired_dirs, manifest = expired_paths(spark, monthly.root.path)
    assert_same_rows(spark.read.parquet(*expired_dirs), [(FEBRUARY, 2), (None, 3)])
    assert manifest.endswith("01.json")


def test_failed_replace_leaves_table_unchanged(spark, monthly):
    failing_df = monthly.read().withColumn(
        "n", expr("IF(n = 2, raise_error('lost'), 9)")
    )
    with pytest.raises(Exception, match="lost"):
        monthly.replace(failing_df)
    with pytest.raises(ValueError, match="outside the replaced periods"):
        monthly.replace(monthly.read(), [None])
    assert_same_rows(monthly.read(), [(JANUARY, 1), (FEBRUARY, 2), (None, 3)])


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "deep/note.txt"
    location.publish_text("première")
    with pytest.raises(FileExistsError):
        location.publish_text("second")
    assert location.read_text() == "première"
    assert Location(spark, str(tmp_path / "deep")).files() == ["note.txt"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    settings = {"spark.checkpoint.dir": "hdfs:///work/"}
    configured_session = SimpleNamespace(sparkContext=context, conf=settings)
    assert workspace.new_temp_path(configured_session, "mart").startswith(
        "hdfs:///work/mart_"
    )


def test_session_defaults_do_not_override_existing_settings(spark):
    timezone_key = "spark.sql.session.timeZone"
    with temporary_settings(spark, {timezone_key: "Asia/Tokyo"}):
        assert build_session().conf.get(timezone_key) == "Asia/Tokyo"
        spark.conf.unset(timezone_key)
        assert build_session().conf.get(timezone_key, None) == "UTC"


def test_staged_files_are_deleted_on_context_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(path.exists() for path in files)
    assert files and not any(path.exists() for path in files)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(results) == [3, 6]
