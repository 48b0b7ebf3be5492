"""Test the SQL script runner and compare the bundled scripts with the reports' cross-check SQL."""

import csv
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, run_duckdb
from tripmart.crosscheck import get_expected_sql
from tripmart.etl.queries import build_and_register_star
from tripmart.etl.sql_scripts import run_scripts, split_script
from tripmart.etl.wide import publish_detail_view
from tripmart.queries import discover_queries
from tripmart.sources import catalog


def read_csv_folder(csv_dir) -> list[dict]:
    parts = [part.read_text().splitlines() for part in csv_dir.glob("*.csv")]
    return [row for lines in parts for row in csv.DictReader(lines)]


def comparable(value):
    """Normalize a value or its CSV representation for comparison."""
    if value is None or value == "":
        return None
    text = value.isoformat() if isinstance(value, date) else str(value)
    for convert in (float, datetime.fromisoformat):
        try:
            return convert(text)
        except ValueError:
            continue
    return text


@pytest.mark.parametrize("folder", ["sf0.01", "awkward", "nulls", "empty"])
def test_bundled_scripts_match_expected_report_results(
    spark, data_dirs, tmp_path, folder
):
    data_dir = data_dirs[folder]
    queries = discover_queries()
    database = build_and_register_star(spark, data_dir)
    publish_detail_view(spark, database)
    results = run_scripts(spark, database, str(tmp_path)).collect()
    assert [row for row in results if row.status == "failed"] == []

    reports = [row for row in results if row.name in queries]
    assert len(reports) >= 25
    for report in reports:
        result_name = f"{report.statement_no:02d}_{report.name}"
        saved_rows = read_csv_folder(tmp_path / report.script / result_name)
        columns, expected = run_duckdb(get_expected_sql(queries[report.name]), data_dir)
        assert len(saved_rows) == report.row_count
        assert_same_rows(
            [
                [report.name, *(comparable(row[name]) for name in columns)]
                for row in saved_rows
            ],
            [[report.name, *map(comparable, row)] for row in expected],
        )


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    script = r"""
        -- name: first
        -- isn't; over
        SELECT 'a;\'b', "c;", `d;`, r'\' /* ; */;;
        (SELECT 2);
        WITH t AS (SELECT 1) INSERT INTO u SELECT * FROM t;
        -- only a remark
    """
    statements = split_script(script)
    assert [(stmt.number, stmt.name, stmt.only_reads) for stmt in statements] == [
        (1, "first", True),
        (2, "statement", True),
        (3, "statement", False),
    ]
    assert statements[0].text.endswith("/* ; */")


def test_custom_script_runs_in_order_and_continues_after_failure(
    spark, tmp_path, database
):
    catalog.create_database(spark, database)
    script = """
        CREATE VIEW numbers AS SELECT id FROM range(3);
        SELECT * FROM nowhere;
        -- name: before
        SELECT * FROM numbers;
        CREATE OR REPLACE VIEW numbers AS SELECT id FROM range(0);
        -- name: after
        SELECT * FROM numbers
    """
    results = run_scripts(spark, database, str(tmp_path), {"own": script}).collect()
    assert [(row.status, row.row_count) for row in results] == [
        ("executed", None),
        ("failed", None),
        ("saved", 3),
        ("executed", None),
        ("saved", 0),
    ]
    assert "nowhere" in results[1].error
    saved_rows = read_csv_folder(tmp_path / "own/03_before")
    assert sorted(row["id"] for row in saved_rows) == ["0", "1", "2"]
    assert spark.catalog.currentDatabase() == "default"
