"""Helpers for running vectorized code on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tripmart
from tripmart.session import shuffle_partitions
from tripmart.sources.locations import Location
from tripmart.workspace import new_temp_path

# Target size of a text chunk, chosen so that its arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17

# Spark's default limit of 64 MB is too high when every task holds several copies of its batch.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
RESULT_ROWS = 10_000

_prepared_sessions = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_sessions:
        return
    package_dir = Path(tripmart.__file__).parent
    buffer = io.BytesIO()
    # If the package isn't a directory, it was loaded from an archive the executors already have.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_location = Location(spark, f"{new_temp_path(spark, package_dir.name)}.zip")
        zip_location.publish_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.qualified)
    _prepared_sessions.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes each text column to ``func`` as a list, with nulls as ""."""
    prepare_executors(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(*chunk) for chunk in iter_text_chunks(*columns)])

    return arrow_udf(apply_in_chunks, return_type)


def iter_text_chunks(*columns: pa.Array) -> Iterator[list[list[str]]]:
    """Yield consecutive, row-aligned chunks of the columns. Long texts are never split."""
    columns = [pc.fill_null(column, "") for column in columns]
    sizes = pc.binary_length(columns[0]).to_numpy().astype(np.int64) + 1
    for start, end in iter_run_bounds((np.cumsum(sizes) - sizes) // CHUNK_BYTES):
        yield [column[start:end].to_pylist() for column in columns]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Its output rows should be narrow."""
    prepare_executors(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(batches))
        while rows := list(islice(results, RESULT_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key_col: str,
    sort_col: str,
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by the bigint ``key_col`` and apply ``func`` to each group, sorted by ``sort_col``.

    Unlike ``applyInArrow``, this sends many groups per batch, which matters when most are tiny.
    The caller is responsible for bounding the group size.
    """

    def apply_per_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        keyed_slices = (
            (batch[key_col][start].as_py(), batch.slice(start, end - start))
            for batch in batches
            if batch.num_rows
            for start, end in iter_run_bounds(batch[key_col].to_numpy())
        )
        for _, group in groupby(keyed_slices, itemgetter(0)):
            yield from func(
                pa.concat_batches([batch_slice for _, batch_slice in group])
            )

    partitioned = df.repartition(shuffle_partitions(df.sparkSession), key_col)
    return map_batches(
        partitioned.sortWithinPartitions(key_col, sort_col), apply_per_group, schema
    )


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    return pairwise(
        [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    )
