"""Structured Streaming helpers for reading directories and writing micro-batches to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tripmart.schema import TRIP_FEED

# By default Spark ignores files a week older than the newest, which would lose late uploads.
FILE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Process backlogs in micro-batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 256 * 2**30


def file_stream(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively, oldest first."""
    return spark.readStream.options(**FILE_OPTIONS, maxBytesPerTrigger=batch_bytes)


def feed_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the meter feed's Parquet files using the declared feed schema."""
    return file_stream(spark, batch_bytes).schema(TRIP_FEED).parquet(path)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    With a trigger ``interval`` such as '1 minute' the query keeps running. Without one it stops
    after processing all available data, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
