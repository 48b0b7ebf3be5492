"""Read and write Parquet tables, each stored in its own directory."""

import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tripmart.sources.locations import Location

COMMIT_MARKER = "_SUCCESS"


class IncompleteTable(RuntimeError):
    """Raised when a table's directory is missing or its write was not committed."""


class UnsafeOutput(ValueError):
    """Raised when overwriting an output path would delete data that the job didn't write."""


def write_table(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite the table at ``path`` with ``frame`` as snappy Parquet and return the row count."""
    require_replaceable(frame.sparkSession, path)
    return _write(
        frame, path, partition_by, "overwrite", {"partitionOverwriteMode": "static"}
    )


def append_rows(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``frame`` to the table at ``path`` and return the number of rows written.

    A killed job leaves committed task files in Hadoop's staging directory, and the next job would
    commit them along with its own. A unique attempt ID gives each append a clean staging directory.
    """
    options = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
    }
    return _write(frame, path, partition_by, "append", options)


def _write(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    options: dict[str, str],
) -> int:
    observation = Observation()
    observed_df = frame.observe(observation, count("*").alias("rows"))
    observed_df.write.options(**options).parquet(
        path, mode, list(partition_by) or None, "snappy"
    )
    return observation.get["rows"]


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a committed table, selecting exactly the columns of ``schema`` if given."""
    require_complete(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_conformed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet from any writer and cast it to ``schema``, raising if a column is missing."""
    try:
        source_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_table(spark, path, schema)
    return source_df.selectExpr(
        *(
            f"CAST({col.name} AS {col.dataType.simpleString()}) AS {col.name}"
            for col in schema
        )
    )


def require_no_path_overlap(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise ``UnsafeOutput`` if an output path equals or contains the input path."""
    source = Location(spark, input_path).qualified
    for output_path in output_paths:
        if f"{source}/".startswith(f"{Location(spark, output_path).qualified}/"):
            raise UnsafeOutput(
                f"writing {output_path} would replace the input {input_path}"
            )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``UnsafeOutput`` if ``path`` holds non-table data, to guard against mistyped paths."""
    folder = Location(spark, path)
    if not folder.exists() or (folder / COMMIT_MARKER).exists():
        return
    unexpected = [name for name in folder.files() if not name.startswith("part-")]
    unexpected += [name for name in folder.folders() if "=" not in name]
    if unexpected:
        raise UnsafeOutput(
            f"{path} is not a table and won't be replaced: it holds {unexpected[0]}"
        )


def create_if_missing(spark: SparkSession, path: str) -> None:
    """Create an empty table if ``path`` is missing, so it can be read before the first write."""
    if not Location(spark, path).exists():
        Location(spark, f"{path}/{COMMIT_MARKER}").publish_text("")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``IncompleteTable`` unless the directory contains the commit marker."""
    if not Location(spark, f"{path}/{COMMIT_MARKER}").exists():
        raise IncompleteTable(f"no finished table at {path}")


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
