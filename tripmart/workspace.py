"""Scratch space on shared cluster storage.

Intermediate results are written here instead of to executor disks, so they survive executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import CACHE_COALESCE_SETTINGS, is_local, temporary_settings
from tripmart.sources.locations import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It gets a new folder, which goes with the process.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tripmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    context = frame.sparkSession.sparkContext
    shared_dir = get_shared_folder(frame.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return frame.checkpoint()


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back.

    Unlike ``checkpoint``, this allows column pruning and provides size statistics for joins.
    """
    spark = frame.sparkSession
    path = path or new_temp_path(spark, "interim")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block.

    The files are deleted on exit so that long-running jobs don't accumulate temporary data.
    """
    staging_dir = new_temp_path(frame.sparkSession, "staged")
    try:
        yield materialize(frame, staging_dir)
    finally:
        location = Location(frame.sparkSession, staging_dir)
        location.file_system.delete(location.hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    with temporary_settings(frame.sparkSession, CACHE_COALESCE_SETTINGS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
