"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import schema
from tripmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS

TABLES = {
    "trips": schema.TRIPS,
    "trip_feed": schema.TRIP_FEED,
    "trip_corrections": schema.TRIP_CORRECTIONS,
    "trip_lines": schema.TRIP_LINES,
    "trip_files": schema.TRIP_FILES,
}

HEADER = ",".join(["VendorID", *TRIP_COLUMNS[1:]])
NOON = datetime(2024, 1, 10, 12)


def trip(pickup: datetime | None = NOON, minutes: float = 10, **changes) -> dict:
    """Build a typical synthetic trip record, with ``changes`` overriding or adding columns."""
    return {
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: (pickup or NOON) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.77,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 13.3,
    } | changes


def make_csv_line(values: Mapping | None = None, **changes) -> str:
    """Format a trip as a raw CSV line. Overrides are written verbatim, so they may be any text."""
    values = {**(values or trip()), **changes}
    return ",".join(
        "" if values[name] is None else str(values[name]) for name in TRIP_COLUMNS
    )


def write_csv(path: Path, lines: Iterable[str]) -> str:
    """Write a raw CSV file with a header and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(path)


def make_arrow_table(rows: Sequence[Mapping], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def write_parquet(path: Path, rows: Sequence[Mapping], spark_schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, spark_schema), path)
    return str(path)


def numbered(rows: Iterable[Mapping], id_column: str = "trip_id") -> list[dict]:
    """Use the zero-based row index as the ID for rows that lack one."""
    return [{id_column: index, **row} for index, row in enumerate(rows)]


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    spark_schema: StructType = schema.TRIPS,
) -> DataFrame:
    """Create a DataFrame whose first (ID) column defaults to the row index."""
    return spark.createDataFrame(
        make_arrow_table(numbered(rows, spark_schema.names[0]), spark_schema),
        spark_schema,
    )


def data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables to a data directory. Omitted tables are written empty."""
    for name, spark_schema in TABLES.items():
        rows = numbered(tables.get(name, ()), spark_schema.names[0])
        write_parquet(folder / f"{name}.parquet", rows, spark_schema)
    return str(folder)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a data directory without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def values_of(row: Mapping, columns: Sequence[str] = TRIP_COLUMNS) -> tuple:
    return tuple(row[name] for name in columns)


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return column names and rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected_sql: str, data_dir: str) -> None:
    """Assert columns and rows match the SQL result. At 1M+ rows, compare exactly in Arrow."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expected_sql)
        assert actual.column_names == expected.columns
        if actual.num_rows < 1_000_000:
            assert_same_rows(zip(*actual.to_pydict().values()), expected.fetchall())
        else:
            sort_keys = [(name, "ascending") for name in actual.column_names]
            assert actual.sort_by(sort_keys) == pa.table(expected).cast(
                actual.schema
            ).sort_by(sort_keys)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows are equal in any order, with a floating-point tolerance well below one cent."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(value):
            return value is None, round(value, 6) if isinstance(value, float) else value

        return sorted(
            map(tuple, rows), key=lambda row: [sort_key(value) for value in row]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the mtime of each data file under ``folder``, to detect changes made by a job."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}
