"""Load and crawl jobs: register Parquet folders as catalog tables."""

import logging
import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripmart.etl.editions import Edition
from tripmart.etl.star import STAR_TABLES
from tripmart.session import run_concurrently
from tripmart.sources import catalog
from tripmart.sources.locations import Location
from tripmart.sources.tables import (
    IncompleteTable,
    require_complete,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

REGISTERED = "registered"
FAILED = "failed"

# A new database is located next to its tables, under a folder name that the crawler ignores.
DATABASE_FOLDER = "_database"

# Errors that are specific to one table and don't imply that the others will fail.
TABLE_ERRORS = (IncompleteTable, PySparkException, Py4JJavaError, ValueError)


def register_tables(
    spark: SparkSession,
    input_folder: str,
    database: str,
    tables: Sequence[str] = STAR_TABLES,
) -> None:
    """Register ``tables`` from ``input_folder``, raising an error if any is missing."""
    catalog.create_database(spark, database, f"{input_folder}/{DATABASE_FOLDER}")
    snapshot = Edition(spark, input_folder)
    run_concurrently(
        spark, lambda table: _register_table(spark, snapshot, database, table), tables
    )


def load(
    spark: SparkSession,
    input_folder: str,
    database: str,
    tables: Sequence[str] = STAR_TABLES,
) -> DataFrame:
    """Register ``tables`` on a best-effort basis and report the result for each.

    A missing, incomplete or unreadable table doesn't block the others. Returns each table's
    ``status``, ``row_count`` and ``column_count``.
    """
    catalog.create_database(spark, database, f"{input_folder}/{DATABASE_FOLDER}")
    snapshot = Edition(spark, input_folder)

    def try_register(table: str) -> tuple:
        try:
            _register_table(spark, snapshot, database, table)
            df = spark.table(catalog.quoted(database, table))
            row_count = df.count()
            column_count = len(df.columns)
        except TABLE_ERRORS as error:
            log.error("could not register %s.%s: %s", database, table, error)
            return table, FAILED, None, None
        log.info(
            "registered %s.%s: %d rows, %d columns",
            database,
            table,
            row_count,
            column_count,
        )
        return table, REGISTERED, row_count, column_count

    results = run_concurrently(spark, try_register, tables)
    return create_small_dataframe(
        spark,
        results,
        "table_name string, status string, row_count bigint, column_count int",
    )


def _register_table(
    spark: SparkSession, snapshot: Edition, database: str, table: str
) -> None:
    require_complete(spark, snapshot.path(table))
    catalog.register_table(spark, database, table, snapshot.path(table))


def crawl(spark: SparkSession, root: str, database: str) -> list[str]:
    """Create or refresh one table per folder under ``root`` and return the table names.

    Names and schemas are inferred from the folders. A folder that is being written or contains no
    Parquet data is skipped, and its existing catalog entry is left unchanged.
    """
    catalog.create_database(spark, database, f"{root}/{DATABASE_FOLDER}")
    folders: dict[str, str] = {}
    snapshot = Edition(spark, root)
    for folder in sorted({*snapshot.root.folders(), *snapshot.homes}):
        table = re.sub(r"[^a-z0-9_]", "_", folder.lower())
        if folders.setdefault(table, folder) != folder:
            log.warning(
                "passing over %s: %s has the same table name", folder, folders[table]
            )

    def try_refresh(table: str) -> bool:
        folder = Location(spark, snapshot.path(folders[table]))
        try:
            if (folder / "_temporary").exists():
                require_complete(spark, folder.path)
            catalog.register_table(spark, database, table, folder.path)
        except TABLE_ERRORS as error:
            log.warning("passing over %s: %s", folder.path, error)
            return False
        return True

    return [
        table
        for table, registered in zip(
            folders, run_concurrently(spark, try_refresh, folders)
        )
        if registered
    ]


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column in ``database``, with its data type and its table's row count."""
    counts = catalog.count_rows(
        spark, database, catalog.list_tables(spark, database)
    ).collect()
    columns = [
        (table, column, data_type, row_count)
        for table, row_count in counts
        for column, data_type in catalog.describe_table(spark, database, table)
    ]
    return create_small_dataframe(
        spark,
        columns,
        "table_name string, column_name string, data_type string, table_rows bigint",
    )
