"""Tests for the load and crawl jobs."""

import pytest

from tests.support import get_file_mtimes, read_stored_rows, values_of
from tripmart.etl import queries
from tripmart.etl.load import crawl, describe_database, load
from tripmart.etl.star import DIMENSIONS
from tripmart.sources import catalog


def test_load_continues_after_table_failures_and_does_not_modify_data(
    spark, tmp_path, database
):
    for table in ("good", "unfinished", "corrupt"):
        spark.range(3).coalesce(1).write.parquet(str(tmp_path / table))
    (tmp_path / "unfinished" / "_SUCCESS").unlink()
    # Simulate corruption with a text file that has a Parquet file name.
    (tmp_path / "corrupt" / "part-9.parquet").write_text("not Parquet")
    mtimes_before = get_file_mtimes(tmp_path)

    for _ in range(2):
        status_df = load(
            spark, str(tmp_path), database, ["absent", "unfinished", "corrupt", "good"]
        )
        assert [tuple(row) for row in status_df.collect()] == [
            *(
                (table, "failed", None, None)
                for table in ("absent", "unfinished", "corrupt")
            ),
            ("good", "registered", 3, 1),
        ]
    assert catalog.list_tables(spark, database) == ["good"]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reload_updates_table_location(spark, tmp_path, database):
    for folder, row_count in (("old", 2), ("it's new", 5)):
        spark.range(row_count).write.parquet(str(tmp_path / folder / "numbers"))
        load(spark, str(tmp_path / folder), database, ["numbers"])
        assert spark.table(f"{database}.numbers").count() == row_count
    assert spark.read.parquet(str(tmp_path / "old" / "numbers")).count() == 2


def test_load_does_not_drop_managed_table_with_same_name(spark, tmp_path, database):
    catalog.create_database(spark, database)
    spark.range(7).write.saveAsTable(f"{database}.numbers")
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    assert load(spark, str(tmp_path), database, ["numbers"]).first().status == "failed"
    assert spark.table(f"{database}.numbers").count() == 7


def test_recrawl_discovers_new_tables_files_columns_and_partitions(
    spark, tmp_path, database
):
    def append_rows(folder, *column_exprs):
        writer = spark.range(2).selectExpr("id", *column_exprs).write.mode("append")
        writer.parquet(
            str(tmp_path / folder), partitionBy="day" if folder == "by_day" else None
        )

    append_rows("plain")
    append_rows("by_day", "DATE '2024-01-01' AS day")
    assert crawl(spark, str(tmp_path), database) == ["by_day", "plain"]
    assert spark.table(f"{database}.plain").count() == 2

    append_rows("plain", "'x' AS Note")
    append_rows("by_day", "DATE '2024-01-02' AS day")
    append_rows("Late Arrival")
    crawl(spark, str(tmp_path), database)
    assert {tuple(row) for row in describe_database(spark, database).collect()} == {
        ("plain", "id", "bigint", 4),
        ("plain", "note", "string", 4),
        ("by_day", "id", "bigint", 4),
        ("by_day", "day", "date", 4),
        ("late_arrival", "id", "bigint", 2),
    }


def test_crawl_skips_empty_directories_and_in_progress_writes(
    spark, tmp_path, database
):
    for folder in ("being_written", "from_another_tool"):
        spark.range(1).write.parquet(str(tmp_path / folder))
        (tmp_path / folder / "_SUCCESS").unlink()
    (tmp_path / "being_written" / "_temporary").mkdir()
    (tmp_path / "empty").mkdir()
    assert crawl(spark, str(tmp_path), database) == ["from_another_tool"]


@pytest.mark.parametrize("folder", ["sf0.001", "awkward", "empty"])
def test_crawl_describes_all_nine_mart_tables(spark, data_dirs, folder):
    trips = read_stored_rows(data_dirs[folder], "trips")
    dimension_counts = {
        table: len({values_of(trip, dimension.key) for trip in trips})
        for table, dimension in DIMENSIONS.items()
    }
    rows = queries.crawl_catalog(spark, data_dirs[folder]).collect()
    expected = dimension_counts | {"extracted": len(trips), "fact_table": len(trips)}
    assert {row.table_name: row.table_rows for row in rows} == expected
    assert len(rows) == 20 + 17 + 13 + 2 * 2 + 4 * 3
    assert {row.data_type for row in rows if row.column_name.endswith("_id")} == {
        "bigint"
    }
    assert {row.data_type for row in rows if "tpep" in row.column_name} == {
        "timestamp_ntz"
    }
