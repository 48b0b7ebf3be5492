"""Test the ETL pipeline end to end with injected failures."""

import pytest

from tests.support import make_csv_line, get_file_mtimes, trip, write_csv
from tripmart.etl import run, transform
from tripmart.etl.run import StageFailed, run_etl
from tripmart.etl.star import STAR_TABLES, read_star_from_catalog
from tripmart.quality.integrity import require_integrity
from tripmart.quality.report import QualityFailure
from tripmart.sources import catalog
from tripmart.sources.tables import IncompleteTable, write_table

THREE_TRIP_ROW_COUNTS = dict.fromkeys(STAR_TABLES, 1) | {
    "fact_table": 3,
    "datetime_dim": 3,
}


@pytest.fixture
def etl(spark, tmp_path, database):
    """Return a callable that runs the ETL on a landing directory with three distinct trips."""
    write_csv(
        tmp_path / "raw" / "week.csv",
        [make_csv_line(trip(minutes=n)) for n in (1, 2, 3, 3)],
    )
    return lambda: run_etl(
        spark, str(tmp_path / "raw"), str(tmp_path / "mart"), database
    )


def inject_fact_write_failures(monkeypatch, times: int) -> None:
    """Make the next `times` fact table writes fail after a partial write."""
    failures = iter(range(1, times + 1))

    def flaky_write(df, path):
        if path.endswith("fact_table") and next(failures, None):
            write_table(df.limit(1), path)
            raise OSError("storage went away")
        return write_table(df, path)

    monkeypatch.setattr(transform, "write_table", flaky_write)


def test_single_failure_is_retried(etl, monkeypatch):
    inject_fact_write_failures(monkeypatch, times=1)
    assert etl() == THREE_TRIP_ROW_COUNTS


def test_failed_run_resumes_without_rewriting_completed_tables(
    spark, etl, tmp_path, database, monkeypatch
):
    inject_fact_write_failures(monkeypatch, times=2)
    with pytest.raises(StageFailed, match="transform"):
        etl()
    assert not spark.catalog.databaseExists(database)
    mart_dir = tmp_path / "mart"
    completed_mtimes = get_file_mtimes(mart_dir / "extracted") | get_file_mtimes(
        mart_dir / "datetime_dim"
    )

    assert etl() == THREE_TRIP_ROW_COUNTS
    assert (
        completed_mtimes
        and completed_mtimes.items() <= get_file_mtimes(mart_dir).items()
    )
    require_integrity(read_star_from_catalog(spark, database))


def test_partially_overwritten_table_is_not_in_catalog(
    spark, etl, database, monkeypatch
):
    etl()
    inject_fact_write_failures(monkeypatch, times=2)
    with pytest.raises(StageFailed):
        etl()
    assert "fact_table" not in catalog.list_tables(spark, database)


@pytest.mark.parametrize("stopped", [False, True])
def test_new_input_starts_new_run(spark, etl, tmp_path, database, stopped):
    if stopped:
        run.EtlRun(
            spark, str(tmp_path / "raw"), str(tmp_path / "mart"), database
        ).extract()
    else:
        etl()
    write_csv(tmp_path / "raw" / "late.csv", [make_csv_line(trip(minutes=4))])
    assert etl()["fact_table"] == 4


def test_run_resumes_after_input_is_archived(spark, etl, tmp_path, database):
    run.EtlRun(spark, str(tmp_path / "raw"), str(tmp_path / "mart"), database).extract()
    (tmp_path / "raw").rename(tmp_path / "archive")
    assert etl() == THREE_TRIP_ROW_COUNTS


def test_stages_raise_when_upstream_stage_is_incomplete(spark, etl, tmp_path, database):
    etl()
    second_run = run.EtlRun(
        spark, str(tmp_path / "raw"), str(tmp_path / "mart"), database
    )
    for stage in (second_run.transform, second_run.load, second_run.verify):
        with pytest.raises(IncompleteTable):
            stage()


def test_missing_input_fails_in_extract_stage(spark, tmp_path, database):
    with pytest.raises(StageFailed, match="extract"):
        run_etl(spark, str(tmp_path / "nowhere"), str(tmp_path / "mart"), database)
    assert not get_file_mtimes(tmp_path)


def test_gated_run_publishes_only_when_quality_checks_pass(spark, tmp_path, database):
    def run_gated_etl(*lines: str) -> dict[str, int]:
        raw_path = write_csv(tmp_path / "raw.csv", lines)
        return run_etl(
            spark,
            raw_path,
            str(tmp_path / "mart"),
            database,
            gated=True,
            keep_rejects=True,
        )

    assert run_gated_etl(make_csv_line(), "cut")["fact_table"] == 1
    published_mtimes = get_file_mtimes(tmp_path / "mart")
    for lines in ([make_csv_line(total_amount=-1, fare_amount=-1)], []):
        with pytest.raises(QualityFailure, match="not published"):
            run_gated_etl(*lines)
        assert (
            read_star_from_catalog(spark, database)("fact_table").first().total_amount
            == 13.3
        )
    assert published_mtimes.items() <= get_file_mtimes(tmp_path / "mart").items()

    assert run_gated_etl(make_csv_line(), make_csv_line(extra=1))["fact_table"] == 2
    assert len(list(tmp_path.glob("mart/_reports/*.json"))) == 4
    rejects_df = spark.read.parquet(f"{tmp_path}/mart/_runs/000001/rejects")
    assert rejects_df.select("reason", "line_text").collect() == [
        ("field_count", "cut")
    ]
