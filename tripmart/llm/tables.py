"""Helpers for reading text tables and joining them with minimal shuffling of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, struct, xxhash64

from tripmart.operators.thinning import key_hash, split_by_keys
from tripmart.sources.datasets import table_path
from tripmart.workspace import materialize

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def document_key(documents: DataFrame) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = documents["doc_id"]
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        xxhash64(coalesce(documents["text"], lit(""))).alias("text_hash"),
    )


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a fixed-width lookup table and broadcast it if it is within ``BROADCAST_ROWS``.

    Otherwise both join sides are shuffled, and adaptive query execution splits skewed partitions.
    """
    materialized = materialize(lookup_df)
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return documents.select(
        document_key(documents).alias("key"), struct("*").alias("row")
    )


def join_on_key(wide_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Run an inner, semi- or anti-join on ``key``, minimizing the shuffle of ``wide_df``.

    A small ``lookup_df`` is broadcast. Otherwise a bounded-size Bloom filter of its keys is
    broadcast, and only the ``wide_df`` rows that pass the filter are shuffled.
    """
    materialized = materialize(lookup_df)
    if materialized.count() <= BROADCAST_ROWS:
        return wide_df.join(broadcast(materialized), "key", how)
    candidates, unmatched = split_by_keys(
        wide_df, ["key"], materialized.select(key_hash(["key"]))
    )
    joined = candidates.join(materialized, "key", how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``document_key`` matches a ``key`` in ``keys``, preserving all columns."""
    excluded_keys = keys.select("key").distinct()
    return join_on_key(to_keyed_rows(documents), excluded_keys, "left_anti").select(
        "row.*"
    )
