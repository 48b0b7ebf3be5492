"""Read and write date-partitioned tables, so jobs scan only the dates they need."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64
from pyspark.sql.types import StructType

from tripmart.functions.trips import pickup_date
from tripmart.session import shuffle_partitions
from tripmart.sources.locations import Location
from tripmart.sources.tables import read_folders, create_small_dataframe, write_table

DATE_COLUMN = "pickup_date"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A date with fewer rows than this is always written to a single file.
MIN_SPLIT_ROWS = 20_000

# Approximate row limit per write task. Takes priority over the session's shuffle partition count.
MAX_TASK_ROWS = 10_000_000

DateRowCounts = Mapping[date | None, int]


def count_rows_by_date(df: DataFrame, date_expr: Column) -> DateRowCounts:
    """Collect row counts per date. The result grows with distinct dates, not with table size."""
    return dict(df.select(date_expr.alias("day")).groupBy("day").count().collect())


def repartition_by_date(
    df: DataFrame,
    date_column: str,
    row_counts: DateRowCounts,
    key_columns: Sequence[str],
) -> DataFrame:
    """Repartition rows evenly, spreading each date over as few partitions as its size requires.

    Dates get consecutive offset ranges sized by their expected ``row_counts``, and the full range
    is split evenly. A hash of the unique key, ``key_columns``, sets a row's offset within its
    date's range. Range partitioning would need an extra pass over all columns, and a rebalance
    misses row count skew in highly compressible data.
    """
    spark = df.sparkSession
    total_rows = sum(row_counts.values())
    max_splits = sum(math.ceil(count / MIN_SPLIT_ROWS) for count in row_counts.values())
    num_partitions = max(
        min(max_splits, shuffle_partitions(spark)), total_rows // MAX_TASK_ROWS + 1
    )

    starts = accumulate(row_counts.values(), initial=0)
    lengths = [count if count >= MIN_SPLIT_ROWS else 1 for count in row_counts.values()]
    schema_ddl = "_date date, _start bigint, _length bigint"
    # Small enough to broadcast: one row per date.
    ranges_df = broadcast(
        create_small_dataframe(spark, zip(row_counts, starts, lengths), schema_ddl)
    )

    offset = col("_start") + pmod(xxhash64(*key_columns), col("_length"))
    return (
        df.join(ranges_df, col(date_column).eqNullSafe(col("_date")), "left")
        .select(
            *df.columns,
            (offset / (total_rows // num_partitions + 1)).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def write_by_date(trips: DataFrame, path: str) -> int:
    """Overwrite the table at ``path``, partitioned by pickup date, and return the row count."""
    dated_df = trips.withColumn(DATE_COLUMN, pickup_date())
    row_counts = count_rows_by_date(trips, pickup_date())
    repartitioned_df = repartition_by_date(
        dated_df, DATE_COLUMN, row_counts, ["trip_id"]
    )
    return write_table(repartitioned_df, path, [DATE_COLUMN])


def read_by_date(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read a date-partitioned table, pruning partitions outside the optional inclusive bounds."""
    df = spark.read.schema(f"{schema.toDDL()}, {DATE_COLUMN} DATE").parquet(path)
    if start_date is not None:
        df = df.where(col(DATE_COLUMN) >= start_date)
    if end_date is not None:
        df = df.where(col(DATE_COLUMN) <= end_date)
    return df


def read_dates(
    spark: SparkSession, path: str, schema: StructType, dates: Iterable[date | None]
) -> DataFrame:
    """Read the given dates without listing other partitions' files. The table need not exist."""
    partition_names = {partition_folder(DATE_COLUMN, day) for day in dates}
    existing_paths = [
        f"{path}/{name}"
        for name in Location(spark, path).folders()
        if name in partition_names
    ]
    return read_folders(spark, existing_paths, schema)


def partition_folder(column: str, value: date | None) -> str:
    """Return the Hive-style partition directory name for a date."""
    return f"{column}={NULL_PARTITION if value is None else value.isoformat()}"
