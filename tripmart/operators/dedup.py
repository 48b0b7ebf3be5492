"""Deduplication operators. All treat nulls as equal, and -0.0 as equal to 0.0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, count, lit, max_by, struct


def deduplicate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct values of ``columns``, counting dropped duplicates in ``removed_copies``.

    Map-side aggregation merges duplicates before the shuffle, so frequent rows don't cause skew.
    """
    return df.groupBy(*columns).agg((count("*") - 1).alias("removed_copies"))


def get_new_records(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each value of ``keys`` that is in ``df`` but not in ``existing_df``.

    Rows with equal keys must be exact duplicates. One aggregation over the union removes both
    duplicates and existing keys. Unlike an anti-join, it merges duplicates before its only shuffle.
    """
    existing_keys = existing_df.select(*keys, lit(True).alias("_stored"))
    value_aggs = [
        any_value(name).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(count("_stored").alias("_stored"), *value_aggs)
        .where("_stored = 0")
        .select(df.columns)
    )


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each ``key`` according to ``order_by``.

    Unlike a window function, the aggregation drops older versions before the shuffle, so keys with
    many versions don't cause skew.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, "_latest.*")
