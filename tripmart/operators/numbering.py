"""Global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tripmart.workspace import checkpoint, materialize


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and sum (``weight_total``).

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes a
    local running total, which is offset by the totals of preceding partitions. Range boundaries are
    randomly sampled, so the partitions are checkpointed: both steps, and any retried task, must see
    the same ones. ``by`` and ``order_by`` together should uniquely identify a row.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    checkpointed = checkpoint(partitioned)
    # A segment is a group's rows within one partition. The struct makes the join key null-safe.
    segment_key = struct(*by, "_range").alias("_piece")

    group_window = Window.partitionBy(*by)
    segment_sum = F.sum(weight)
    offsets = checkpointed.groupBy(*by, "_range").agg(
        segment_key,
        (F.sum(segment_sum).over(group_window.orderBy("_range")) - segment_sum).alias(
            "_offset"
        ),
        F.sum(segment_sum).over(group_window).alias("weight_total"),
    )
    # Without groups there is only one offset per partition, so broadcast them. With groups, let
    # Spark choose the join strategy from the materialized size.
    offsets = materialize(offsets) if by else broadcast(offsets)

    window = Window.partitionBy("_range", *by).orderBy(*order_by)
    local_total = (
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    # Repartition by ID, or the window's shuffle would hash several ranges into one task.
    return (
        checkpointed.repartitionById(
            max(checkpointed.rdd.getNumPartitions(), 1), "_range"
        )
        .select("*", segment_key, local_total.alias("_before"))
        .join(offsets.drop(*by, "_range"), "_piece")
        .withColumn("weight_before", col("_offset") + col("_before"))
        .select(*df.columns, "weight_before", "weight_total")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``first``. Deterministic if ``order_by`` is unique.

    Each sorted range partition is numbered locally, then offset by the row counts of preceding
    ones. Range boundaries are randomly sampled, so the data is materialized between the two steps.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    with_ids = materialize(sorted_df.withColumns(id_cols))
    rows_before = F.sum("_rows").over(Window.orderBy("_range")) - col("_rows")
    offsets = (
        with_ids.groupBy("_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_lowest"))
        .select("_range", (first + rows_before - col("_lowest")).alias("_offset"))
    )
    # There is one offset per shuffle partition, so the broadcast doesn't grow with the row count.
    joined = with_ids.join(broadcast(offsets), "_range")
    return joined.select(
        *df.columns, (col("_offset") + col("_serial")).alias(output_col)
    )
