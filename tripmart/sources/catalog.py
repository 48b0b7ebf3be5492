"""Manage external catalog tables over existing directories. Never rewrites or deletes data."""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripmart.sources.locations import Location
from tripmart.sources.tables import create_small_dataframe


def quoted(*parts: str) -> str:
    """Build a backtick-quoted multipart SQL identifier. Parts may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def parquet_identifier(spark: SparkSession, path: str) -> str:
    """Return the SQL identifier for querying an unregistered Parquet file or directory."""
    return quoted("parquet", Location(spark, path).qualified)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist. ``location`` defaults to the Spark warehouse."""
    location_clause = _location_sql(Location(spark, location)) if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")


def register_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register a Parquet directory as ``database.table``, with its merged schema and partitions.

    The schema is read first, so an unreadable path leaves any existing registration in place.
    """
    location = Location(spark, path)
    qualified_name = quoted(database, table)
    schema_ddl = spark.read.option("mergeSchema", "true").parquet(path).schema.toDDL()
    partition_columns = ", ".join(map(quoted, _partition_columns(location)))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    unregister_table(spark, database, table)
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet {partition_clause} {_location_sql(location)}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(qualified_name)


def _partition_columns(location: Location) -> Iterator[str]:
    while partition_dir := location.last_match("*=*"):
        yield partition_dir.partition("=")[0]
        location /= partition_dir


def _location_sql(location: Location) -> str:
    escaped_path = location.qualified.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


def unregister_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop an external table. Raise for a managed table, as dropping it would delete its data."""
    qualified_name = quoted(database, table)
    if not spark.catalog.tableExists(qualified_name):
        return
    if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
        raise ValueError(f"{database}.{table} exists and is not an external table")
    spark.sql(f"DROP TABLE {qualified_name}")


def publish_view(
    spark: SparkSession, database: str, view: str, query: str
) -> DataFrame:
    """Create or replace a permanent view and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, view)} AS {query}")
    return spark.table(quoted(database, view))


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of a database's tables and permanent views."""
    rows = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def describe_table(
    spark: SparkSession, database: str, table: str
) -> list[tuple[str, str]]:
    """Return the lowercase name and data type of each column of a catalog table."""
    return [
        (name.lower(), dtype)
        for name, dtype in spark.table(quoted(database, table)).dtypes
    ]


def count_rows(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for the given tables, using a single query."""
    count_dfs = [
        spark.table(quoted(database, table)).select(lit(table), count("*"))
        for table in tables
    ]
    empty_df = create_small_dataframe(spark, [], "table_name string, row_count bigint")
    return reduce(DataFrame.union, count_dfs, empty_df)
