"""Strict parsing of raw trip CSV files.

Spark's CSV reader is too permissive here: it accepts ``NaN`` and ``1e5`` as numbers, and it drops
a file's first line whether or not it is a header. Instead, files are read as text, which keeps
them splittable, and each line is validated against the trip schema with built-in string functions.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

from tripmart.schema import TRIP_COLUMNS, TRIP_RECORD

HEADER_START = "VendorID,"

# Parse statuses stored in the verdict column.
VALID = "valid"
SKIPPED = "skipped"
WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
REJECTED = (WRONG_FIELD_COUNT, BAD_VALUE)

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in TRIP_RECORD}

# Allowed format per data type, including empty and space-padded values. These only reject what
# Spark's casts would wrongly accept; the cast validates the rest. Simple character classes
# match several times faster than full numeric patterns.
TYPE_PATTERNS = {
    "int": r"[ 0-9-]*",
    "bigint": r"[ 0-9-]*",
    "double": r"[ 0-9.-]*",
    "timestamp_ntz": r" *(?:(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *)?",
    "string": r"[^,]*",
}

# Matches a full unquoted line.
RECORD_PATTERN = (
    r"\A" + ",".join(TYPE_PATTERNS[dtype] for dtype in COLUMN_TYPES.values()) + r"\z"
)

# Matches a field and its trailing comma, capturing either the quoted content or the unquoted text.
FIELD_PATTERN = r' *+"((?:[^"]++|"")*+)" *+,|([^,]*+),'

READ_OPTIONS = {"recursiveFileLookup": "true"}


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, with Spark's text source."""
    return spark.read.options(**READ_OPTIONS).text(path)


def raw_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` for each line of a text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write archived lines back to raw CSV files so that an extract can be rerun.

    Output is partitioned by ``file_id`` with one part file per task, so large files stay split.
    """
    lines_df.select("file_id", "line_text").write.mode("append").partitionBy(
        "file_id"
    ).text(output_dir)


def is_skipped() -> Column:
    """Return whether a line is blank or a header. Headers can appear anywhere in a file."""
    line = col("line_text")
    return (trim(line) == "") | line.startswith(HEADER_START)


def is_unexpected_header() -> Column:
    """Return whether a line is a header that doesn't match the trip column names and order."""
    line = col("line_text")
    return line.startswith(HEADER_START) & (lower(line) != ",".join(TRIP_COLUMNS))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the parsed trip columns, which are only reliable on ``VALID`` lines."""
    unquoted_df = lines_df.withColumn("plain", _unquote_fields())
    split_df = unquoted_df.withColumn(
        "fields", when(col("plain").rlike(RECORD_PATTERN), split("plain", ","))
    )
    field_exprs = {
        field.name: f"trim(get(fields, {index}))"
        for index, field in enumerate(TRIP_RECORD)
    }
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"{_cast_sql(field_exprs[name], dtype)} AS {name}"
            for name, dtype in COLUMN_TYPES.items()
        ),
    )
    cast_checks = [
        is_valid_cast(col(name), dtype) | expr(f"{field_exprs[name]} = ''")
        for name, dtype in COLUMN_TYPES.items()
    ]
    parse_status = (
        when(reduce(and_, cast_checks), VALID)
        .when(is_skipped(), SKIPPED)
        .when(size(split("plain", ",")) != len(TRIP_COLUMNS), WRONG_FIELD_COUNT)
        .otherwise(BAD_VALUE)
    )
    return with_verdict(typed_df, parse_status).drop("plain", "fields")


def with_verdict(parsed_df: DataFrame, parse_status: Column) -> DataFrame:
    """Add the ``verdict`` column by exploding a one-element array to block predicate pushdown.

    A filter on a plain column would be pushed below the parsing and repeat it for every field.
    """
    return parsed_df.withColumn("verdict", explode(array(parse_status)))


def explode_fields(lines_df: DataFrame) -> DataFrame:
    """Explode 19-field lines into one row per field with 0-based ``place`` and trimmed ``text``."""
    split_df = lines_df.where(~is_skipped()).withColumn("fields", split_fields())
    complete_fields = when(size("fields") == len(TRIP_COLUMNS), col("fields"))
    exploded_df = split_df.select(
        *lines_df.columns, posexplode(complete_fields).alias("place", "text")
    )
    return exploded_df.withColumn("text", trim("text"))


def matches_type(text: Column, dtype: str) -> Column:
    """Return whether a field's trimmed, non-empty text is a valid ``dtype`` value."""
    return text.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z") & is_valid_cast(
        text.try_cast(dtype), dtype
    )


def is_valid_cast(value: Column, dtype: str) -> Column:
    """Return whether a cast succeeded. A double that overflows becomes infinity, not null."""
    return (
        (F.abs(value) < math.inf).eqNullSafe(True)
        if dtype == "double"
        else value.isNotNull()
    )


def matches_column_type(text: Column, index: Column) -> Column:
    """Return whether trimmed text is valid for the trip column at ``index``; null if empty."""
    is_valid = when(text == "", None)
    for dtype in dict.fromkeys(COLUMN_TYPES.values()):
        indices = [
            i
            for i, column_type in enumerate(COLUMN_TYPES.values())
            if column_type == dtype
        ]
        is_valid = is_valid.when(index.isin(indices), matches_type(text, dtype))
    return is_valid


def column_name(index: Column) -> Column:
    """Return the name of the trip column at a 0-based index."""
    return get(lit(list(TRIP_COLUMNS)), index.cast("int"))


def first_bad_column() -> Column:
    """Return the name of the first invalid column in a ``BAD_VALUE`` line."""
    fields = split_fields()
    valid_flags = transform(
        fields, lambda text, index: matches_column_type(trim(text), index)
    )
    return column_name(array_position(valid_flags, False) - 1)


def split_fields() -> Column:
    """Split a line into unquoted fields, with embedded commas encoded as newlines."""
    return split(_unquote_fields(), ",")


def _unquote_fields() -> Column:
    """Unquote a line's fields so that every remaining comma is a delimiter.

    Embedded commas are encoded as newlines, which cannot otherwise occur within a line.
    """
    line = col("line_text")
    newline_delimited = substr(
        regexp_replace(concat(line, lit(",")), FIELD_PATTERN, "\n$1$2"), lit(2)
    )
    unquoted = translate(replace(newline_delimited, lit('""'), lit('"')), "\n,", ",\n")
    return when(line.contains('"'), unquoted).otherwise(line)


def _cast_sql(field_expr: str, dtype: str) -> str:
    value_expr = (
        rf"replace({field_expr}, '\n', ',')"
        if dtype == "string"
        else f"try_cast({field_expr} AS {dtype})"
    )
    return f"IF({field_expr} = '', NULL, {value_expr})"
