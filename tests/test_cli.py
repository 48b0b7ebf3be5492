"""End-to-end tests for the CLI commands, from raw files to reports, including exit codes."""

from datetime import timedelta

import pytest

from tests.support import NOON, make_csv_line, trip, write_csv, write_parquet
from tripmart.cli import main
from tripmart.incremental.corrections import CorrectableTrips
from tripmart.incremental.daily_kpis import DailyKpiTable
from tripmart.schema import TRIP_FEED, TRIPS
from tripmart.sources.datasets import table_path
from tripmart.streaming import ingest, monitors


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_daily_pipeline_commands_run_end_to_end(spark, run, tmp_path, database):
    write_csv(tmp_path / "raw/week.csv", [make_csv_line(), make_csv_line(extra=1)])
    write_csv(tmp_path / "landing/late.csv", [make_csv_line(extra=2)])
    write_parquet(tmp_path / "feed", [trip(NOON + timedelta(1))], TRIP_FEED)
    (tmp_path / "own.sql").write_text(
        "-- name: size\nSELECT count(*) AS n FROM tbl_analytics"
    )
    for command in (
        "extract @raw @trips --rejects @rejects",
        "ingest @landing @trips @checkpoint",
        "screen @trips @accepted @faulty",
        "transform @accepted @mart",
        "merge @feed @mart",
        f"load @mart --database {database}",
        f"crawl @mart --database {database}",
        "integrity @mart",
        "quality @mart @reports",
        "by-date @trips @compact",
        "dashboard @compact @dashboard",
        f"publish @mart --database {database}",
        f"sql @mart @results --database {database} --script @own.sql",
    ):
        assert run(command) == 0, command
    assert next(tmp_path.glob("results/own/01_size/*.csv")).read_text().split() == [
        "n",
        "4",
    ]
    assert spark.read.parquet(str(tmp_path / "dashboard")).first().trips == 3
    assert (
        spark.table(f"{database}.vw_daily_kpis").agg({"total_trips": "sum"}).first()[0]
        == 4
    )
    assert spark.read.parquet(str(tmp_path / "mart/dashboard")).count() == 2

    assert (
        run(
            f"archive @mart @old --database {database} --as-of 2024-01-12 --keep-days 1"
        )
        == 0
    )
    assert spark.table(f"{database}.tbl_analytics").count() == 1


def test_extract_output_is_valid_input_for_queries_and_charts(run, tmp_path, capsys):
    write_csv(
        tmp_path / "raw.csv",
        [make_csv_line(), make_csv_line(payment_type=2, total_amount=7.25)],
    )
    assert run("extract @raw.csv @data/trips.parquet") == 0
    assert run("query sample_trips @data --csv @preview") == 0
    header = next(tmp_path.glob("preview/*.csv")).read_text().splitlines()[0]
    assert header.split(",") == TRIPS.names

    assert run("dashboard @data/trips.parquet @dashboard") == 0
    assert (
        run("charts @dashboard --first-date 2024-01-10 --payment-names Cash Dispute")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "7.25" in stdout and "Credit card" not in stdout


def test_failures_return_exit_code_one(run, tmp_path, database):
    assert run(f"run @nowhere @mart --database {database}") == 1
    assert run(f"load @mart --database {database}") == 1
    write_csv(tmp_path / "raw.csv", [make_csv_line(total_amount=-1, fare_amount=-1)])
    assert run(f"run @raw.csv @mart --database {database}") == 0
    assert run("quality @mart @reports") == 1
    assert run("extract @raw.csv @mart") == 1
    assert run("integrity @nowhere") == 1


def test_incremental_and_streaming_commands(
    spark, run, tmp_path, data_dirs, database, capsys
):
    trips_path, feed_path, corrections_path = (
        table_path(data_dirs["single"], name)
        for name in ("trips", "trip_feed", "trip_corrections")
    )
    assert run(f"transform {trips_path} @mart") == 0
    assert run(f"update @mart --database {database} --records {feed_path}") == 0
    options = f"--start-from {trips_path} --compact --mart @mart --database {database}"
    assert run(f"correct {corrections_path} @corrected {options}") == 0
    fact_rows = spark.table(f"{database}.fact_table").collect()
    assert sorted(row.tip_amount for row in fact_rows) == [2, 3]
    assert run("expired @corrected") == 0
    assert "period=2024-01-10" in capsys.readouterr().out
    assert (
        CorrectableTrips(spark, f"{tmp_path}/corrected").read().first().tip_amount == 3
    )
    assert run(f"daily-kpis {feed_path} @kpis --start-from {trips_path}") == 0
    assert DailyKpiTable(spark, f"{tmp_path}/kpis").read().first().total_trips == 2
    assert run(f"stream {feed_path} @hourly --kind hourly") == 0
    assert monitors.hourly_table(spark, f"{tmp_path}/hourly").read().first().trips == 1
    assert run(f"alerts {trips_path} {feed_path} @alerts") == 0
    assert ingest.read_alerts(spark, f"{tmp_path}/alerts").isEmpty()


def test_query_command_prints_results_or_exports_csv(run, tmp_path, data_dirs, capsys):
    assert run(f"query kpi_dashboard {data_dirs['single']}") == 0
    assert "Total Revenue" in capsys.readouterr().out
    assert run(f"query trip_volume {data_dirs['single']} --csv @volume") == 0
    assert "Peak Hour,1.0,12" in next(tmp_path.glob("volume/*.csv")).read_text()
