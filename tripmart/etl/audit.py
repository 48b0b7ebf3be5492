"""Line count auditing and column type inference for raw CSV files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from tripmart.schema import TRIP_COLUMNS
from tripmart.sources import raw_csv

# Bit flags for the candidate types, narrowest first. Falls back to string if none match.
INT, BIGINT, DOUBLE, TIMESTAMP = 1, 2, 4, 8
TYPE_NAMES = {INT: "int", BIGINT: "bigint", DOUBLE: "double", TIMESTAMP: "timestamp"}


def audit_line_counts(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Count skipped lines, rejected lines, new trips and duplicates for each listed file.

    A trip counts as new in the first file that contains it, ordered by landing time and file id.
    Lines are parsed only once: one grouping set counts lines per file while the other finds each
    trip's first file.
    """
    landing_window = Window.orderBy("landed_at", "file_id")
    ranked_files_df = files_df.withColumn("turn", row_number().over(landing_window))
    parsed_df = raw_csv.parse_lines(
        lines_df.join(ranked_files_df.select("file_id", "turn"), "file_id")
    )

    file_keys = ["verdict", "file_id"]
    trip_keys = ["verdict", *TRIP_COLUMNS]
    grouped_df = parsed_df.groupingSets(
        [file_keys, trip_keys], "file_id", *trip_keys
    ).agg(F.min("turn").alias("turn"), count("*").alias("lines"))
    is_trip_group = col("file_id").isNull()

    def count_lines(*verdicts: str) -> Column:
        return F.sum(
            when(~is_trip_group & col("verdict").isin(*verdicts), col("lines"))
        )

    counts_df = grouped_df.groupBy("turn").agg(
        count_lines(raw_csv.SKIPPED).alias("skipped_lines"),
        count_lines(*raw_csv.REJECTED).alias("rejected_lines"),
        count_lines(raw_csv.VALID).alias("valid_lines"),
        count_if(is_trip_group & (col("verdict") == raw_csv.VALID)).alias("new_trips"),
    )
    return (
        ranked_files_df.join(counts_df, "turn", "left")
        .fillna(0, counts_df.columns)
        .selectExpr(
            "file_id",
            "file_name",
            "skipped_lines + rejected_lines + valid_lines AS total_lines",
            "skipped_lines",
            "rejected_lines",
            "new_trips",
            "valid_lines - new_trips AS repeated_lines",
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count non-empty values for each file and column.

    Each value maps to a bitmask of compatible types. A bitwise AND over the column leaves the
    types compatible with all of its values.
    """
    text = col("text")
    column_stats_df = (
        raw_csv.explode_fields(lines_df)
        .withColumn("types", when(text != "", _compatible_type_mask(text)))
        .groupBy("file_id", "place")
        .agg(bit_and("types").alias("shared"), count("types").alias("filled_values"))
    )
    type_mask = col("shared")
    candidates = [
        when(type_mask.bitwiseAND(bit) > 0, name) for bit, name in TYPE_NAMES.items()
    ]
    return column_stats_df.select(
        "file_id",
        raw_csv.column_name(col("place")).alias("column_name"),
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        "filled_values",
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that ``text`` can be parsed as.

    Checks for a decimal point or colon first, so most values need only one pattern match.
    """
    return (
        when(text.contains(".") & raw_csv.matches_type(text, "double"), DOUBLE)
        .when(
            text.contains(":") & raw_csv.matches_type(text, "timestamp_ntz"), TIMESTAMP
        )
        .when(raw_csv.matches_type(text, "int"), INT | BIGINT | DOUBLE)
        .when(raw_csv.matches_type(text, "bigint"), BIGINT | DOUBLE)
        .when(raw_csv.matches_type(text, "double"), DOUBLE)
        .otherwise(0)
    )
