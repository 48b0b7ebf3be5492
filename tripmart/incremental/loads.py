"""Split a backlog into batches that are committed sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, spark_partition_id

from tripmart.workspace import materialize

# Every batch scans the backlog. Above this many, one sort is cheaper than repeated full scans.
MAX_UNSORTED_LOADS = 8


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of roughly equal size; ``time_col`` must be non-null.

    A failure then loses only the current batch. Rows with equal timestamps stay in the same batch.
    """
    if num_batches < 2:
        return [df]
    if num_batches > MAX_UNSORTED_LOADS:
        df = _materialize_sorted(df, time_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(
        percentile_approx(time_col, quantiles, 50 * num_batches).cast("array<string>")
    ).first()[0]
    batches, remaining = [], df
    for boundary in dict.fromkeys(boundaries or ()):
        is_within_boundary = col(time_col) <= lit(boundary).cast("timestamp_ntz")
        batches.append(remaining.where(is_within_boundary))
        remaining = df.where(~is_within_boundary)
    return [*batches, remaining]


def _materialize_sorted(df: DataFrame, time_col: str) -> DataFrame:
    """Materialize ``df`` range-partitioned by time, splitting skewed times by source partition."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return materialize(
        with_partition_id.repartitionByRange(time_col, "_origin").drop("_origin")
    )
