"""Compact dimension members for cheaper shuffles and storage by omitting values encoded in ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tripmart.etl.star import Dimension

VALUES_COLUMN = "own_values"


def is_packed_from_key(dimension: Dimension) -> Column:
    """Return a predicate for members whose id is bit-packed and unpacks to their natural key."""
    id_column = dimension.id_column
    conditions = [
        f"{name} <=> {value}"
        for name, value in dimension.unpacked_key_sql(id_column).items()
    ]
    return expr(" AND ".join([f"{id_column} >= 0", *conditions]))


def compact_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return each member's id and ``VALUES_COLUMN``, which is null if derivable from the id."""
    attribute_names = [name for name in members.columns if name != dimension.id_column]
    values = struct(*attribute_names)
    if (
        dimension.fields
        and members.select(_get_attribute_columns(dimension)).columns == attribute_names
    ):
        is_derivable = is_packed_from_key(dimension) & (
            values == struct(*_get_attribute_columns(dimension))
        )
        values = when(is_derivable, None).otherwise(values)
    return members.select(dimension.id_column, values.alias(VALUES_COLUMN))


def expand_members(dimension: Dimension, compacted: DataFrame) -> DataFrame:
    """Restore the full member rows from the output of ``compact_members``."""
    id_column = dimension.id_column
    values = col(VALUES_COLUMN)
    if dimension.fields:
        unpacked = dimension.unpacked_key_sql(id_column).items()
        compacted = compacted.withColumns(
            {name: expr(value) for name, value in unpacked}
        )
        if (
            compacted.select(_get_attribute_columns(dimension)).columns
            == compacted.schema[VALUES_COLUMN].dataType.names
        ):
            values = coalesce(values, struct(*_get_attribute_columns(dimension)))
    return compacted.select(id_column, values.alias(VALUES_COLUMN)).select(
        id_column, f"{VALUES_COLUMN}.*"
    )


def _get_attribute_columns(dimension: Dimension) -> list[Column | str]:
    return dimension.columns() if dimension.columns else list(dimension.key)
