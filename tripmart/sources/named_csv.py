"""Parse each trip file by its own header names, to support exports with different layouts.

Column order and case don't matter. Unknown columns are ignored and missing ones are null. A
file's header is its first line that names a trip column; files without one use the default layout.
Header detection takes an extra pass over the files, which remain splittable across tasks.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from tripmart.schema import TRIP_COLUMNS
from tripmart.sources.raw_csv import (
    BAD_VALUE,
    COLUMN_TYPES,
    SKIPPED,
    TYPE_PATTERNS,
    VALID,
    WRONG_FIELD_COUNT,
    is_skipped,
    is_valid_cast,
    split_fields,
    raw_lines,
    with_verdict,
)
from tripmart.workspace import materialize

log = logging.getLogger(__name__)

HEADER_PATTERN = rf'(?i)(?:^|,)[ "]*(?:{"|".join(TRIP_COLUMNS)})[ "]*(?:,|$)'

# Broadcast the layouts only up to this many files.
MAX_BROADCAST_FILES = 200_000


def infer_file_layouts(text_df: DataFrame) -> DataFrame:
    """Infer the column layout of each file that has a header in a Spark text source.

    ``places`` holds each trip column's 1-based position, or 0 if it is in ``missing_columns``.
    """
    first_block_df = raw_lines(text_df.where("_metadata.file_block_start = 0"))
    candidates_df = first_block_df.where(col("line_text").rlike(HEADER_PATTERN))
    headers_df = (
        candidates_df.withColumn("place", monotonically_increasing_id())
        .groupBy("file_name")
        .agg(min_by("line_text", "place").alias("line_text"))
        .withColumn("names", transform(split_fields(), lambda name: lower(trim(name))))
    )
    header_names = col("names")
    expected_names = lit(list(TRIP_COLUMNS))
    return headers_df.select(
        "file_name",
        xxhash64("line_text").alias("header_hash"),
        size(header_names).alias("field_count"),
        transform(
            expected_names, lambda name: array_position(header_names, name).cast("int")
        ).alias("places"),
        array_except(header_names, expected_names).alias("unknown_columns"),
        array_except(expected_names, header_names).alias("missing_columns"),
    )


def parse_by_header(text_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse the lines of a Spark text source into trip columns, ``verdict`` and ``bad_column``.

    Logs each file's unknown and missing columns. If ``lenient``, values may use any format
    that Spark can cast, such as ``1e3`` or ``2024-01-10T12:00``.
    """
    layouts_df = materialize(infer_file_layouts(text_df))
    mismatched_df = layouts_df.where(
        "size(unknown_columns) + size(missing_columns) > 0"
    )
    column_diffs_df = mismatched_df.select(
        "file_name", "unknown_columns", "missing_columns"
    )
    for row in column_diffs_df.toLocalIterator():
        log.warning("%s has the unknown columns %s and lacks %s", *row)
    layouts_df = layouts_df.drop("unknown_columns", "missing_columns")
    layouts_df = (
        broadcast(layouts_df)
        if layouts_df.count() <= MAX_BROADCAST_FILES
        else layouts_df
    )

    split_df = (
        raw_lines(text_df)
        .join(layouts_df, "file_name", "left")
        .withColumn("fields", split_fields())
    )
    fields_df = split_df.withColumns(
        {f"{name}_text": _get_field(name) for name in TRIP_COLUMNS}
    )
    typed_df = fields_df.withColumns(
        {name: _parse_field(name, lenient) for name in TRIP_COLUMNS}
    )
    has_wrong_field_count = size("fields") != coalesce(
        "field_count", lit(len(TRIP_COLUMNS))
    )
    invalid_columns = [
        when(_is_invalid_field(name, lenient), name) for name in TRIP_COLUMNS
    ]
    validated_df = typed_df.withColumn(
        "bad_column", when(~has_wrong_field_count, coalesce(*invalid_columns))
    )
    parse_status = (
        when(is_skipped() | (xxhash64("line_text") == col("header_hash")), SKIPPED)
        .when(has_wrong_field_count, WRONG_FIELD_COUNT)
        .when(col("bad_column").isNotNull(), BAD_VALUE)
        .otherwise(VALID)
    )
    output_columns = ("file_name", "line_text", "bad_column", *TRIP_COLUMNS, "verdict")
    return with_verdict(validated_df, parse_status).select(*output_columns)


def _get_field(name: str) -> Column:
    default_index = TRIP_COLUMNS.index(name)
    return trim(
        get("fields", coalesce(get("places", default_index) - 1, lit(default_index)))
    )


def _parse_field(name: str, lenient: bool) -> Column:
    text = col(f"{name}_text")
    dtype = COLUMN_TYPES[name]
    if dtype == "string":
        return when(text != "", replace(text, lit("\n"), lit(",")))
    # Tools that store nullable integers as floats write them as 1.0.
    normalized = (
        regexp_replace(text, r"\.0*$", "") if lenient and dtype == "int" else text
    )
    return when(text != "", normalized.try_cast(dtype))


def _is_invalid_field(name: str, lenient: bool) -> Column:
    text = col(f"{name}_text")
    dtype = COLUMN_TYPES[name]
    has_valid_format = (
        lit(True) if lenient else text.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z")
    )
    return (text != "") & ~(is_valid_cast(col(name), dtype) & has_valid_format)
