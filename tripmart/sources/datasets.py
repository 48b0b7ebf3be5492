"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart import schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed trips, each with a unique ``trip_id``. Also works on an extracted table."""
    return _read(spark, data_dir, "trips", schema.TRIPS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter feed, which has duplicate and late-arriving records and no trip ids."""
    return _read(spark, data_dir, "trip_feed", schema.TRIP_FEED)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back-office corrections, each a full replacement for a trip record."""
    return _read(spark, data_dir, "trip_corrections", schema.TRIP_CORRECTIONS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw CSV files, one row per line."""
    return _read(spark, data_dir, "trip_lines", schema.TRIP_LINES)


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing directory listing, one row per raw file."""
    return _read(spark, data_dir, "trip_files", schema.TRIP_FILES)


def _read(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    """Read only the declared columns, dropping any added by partition discovery."""
    df = spark.read.schema(table_schema).parquet(table_path(data_dir, table))
    return df.to(table_schema)
