"""Aggregation, reshaping and ranking helpers for reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct


def summarise(rows: DataFrame, /, *by: Column | str, **measures: Column) -> DataFrame:
    """Aggregate per ``by`` group, or globally if omitted, aliasing each measure to its keyword."""
    return rows.groupBy(*by).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def metric_rows(
    rows: DataFrame, columns: Sequence[str], metrics: Iterable[Sequence]
) -> DataFrame:
    """Return one row per metric in a single scan; a union would scan once per metric.

    Each entry in ``metrics`` holds one literal or aggregate expression for each of ``columns``.
    """
    structs = [
        struct(
            *(
                lit(value).alias(name)
                for name, value in zip(columns, metric, strict=True)
            )
        )
        for metric in metrics
    ]
    return rows.agg(array(*structs).alias("metrics")).select(inline("metrics"))


def filter_top_ranks(
    summary: DataFrame,
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep the ``top_n`` ranks per group, including ties, and add the rank as ``rank_col``.

    Spark applies the rank limit within each task before the shuffle, so large groups are safe.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(*order_by))
    return summary.withColumn(rank_col, rank).where(col(rank_col) <= top_n)
