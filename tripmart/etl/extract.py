"""Extract job: parse raw CSV files into a typed, deduplicated trips table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from tripmart.etl.trip_ids import with_trip_ids
from tripmart.schema import TRIP_COLUMNS, TRIP_RECORD, TRIPS
from tripmart.sources.dated import DATE_COLUMN
from tripmart.sources.named_csv import parse_by_header
from tripmart.sources.raw_csv import (
    BAD_VALUE,
    REJECTED,
    SKIPPED,
    VALID,
    first_bad_column,
    is_unexpected_header,
    parse_lines,
    raw_lines,
    read_raw_text,
)
from tripmart.sources.tables import read_table, require_no_path_overlap, write_table

log = logging.getLogger(__name__)

EXTRACTED_SCHEMA = StructType([*TRIP_RECORD, TRIPS["trip_id"]])


@dataclass(frozen=True)
class ExtractSummary:
    """Input line and output trip counts for an extract run."""

    skipped_lines: int
    rejected_lines: int
    valid_lines: int
    new_trips: int

    @property
    def repeats_removed(self) -> int:
        """The number of valid lines dropped as duplicates."""
        return self.valid_lines - self.new_trips

    def __str__(self) -> str:
        return (
            f"{self.valid_lines} rows read, {self.repeats_removed} repeats removed, "
            f"{self.new_trips} trips written, {self.rejected_lines} lines rejected, "
            f"{self.skipped_lines} skipped"
        )


def extract(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
    by_header: bool = False,
    lenient: bool = False,
) -> ExtractSummary:
    """Overwrite the table at ``output_path`` with the deduplicated trips from ``input_path``.

    See ``parse_text`` for ``by_header`` and ``lenient``. Malformed lines are counted and never
    fail the run. If ``rejects_path`` is set, they are written there, which costs an extra pass.
    """
    require_no_path_overlap(
        spark, input_path, *filter(None, (output_path, rejects_path))
    )
    log.info(
        "extracting %s under the schema %s", input_path, TRIP_RECORD.simpleString()
    )
    parsed = parse_text(read_raw_text(spark, input_path), by_header, lenient)

    observation = Observation()
    valid = parsed.observe(observation, *line_count_aggregates()).where(
        col("verdict") == VALID
    )
    trips = with_trip_ids(valid.select(*TRIP_COLUMNS).distinct())
    rows_written = write_table(trips, output_path, [DATE_COLUMN])

    # Spark prunes a stage that turns out to be empty, which also drops its observed metrics.
    counts = (
        observation.get
        if rows_written
        else parsed.agg(*line_count_aggregates()).first().asDict()
    )
    summary = summarise_lines(counts, rows_written, by_header or lenient)
    log.info("extracted to %s: %s", output_path, summary)
    if rejects_path:
        write_table(filter_rejected_lines(parsed), rejects_path)
    return summary


def read_extracted(spark: SparkSession, path: str) -> DataFrame:
    """Read the extracted trips table at ``path``."""
    return read_table(spark, path, EXTRACTED_SCHEMA)


def parse_text(
    text: DataFrame, by_header: bool = False, lenient: bool = False
) -> DataFrame:
    """Parse raw text lines into trip columns and a parse status (``verdict``).

    Fields are mapped by position in the trip schema, or by each file's header with ``by_header``.
    ``lenient`` implies ``by_header`` and accepts any value format that Spark can cast.
    """
    return (
        parse_by_header(text, lenient)
        if by_header or lenient
        else parse_lines(raw_lines(text))
    )


def summarise_lines(
    counts: dict[str, int], new_trips: int, by_header: bool
) -> ExtractSummary:
    """Summarise ``line_count_aggregates`` results, warning if files were probably misparsed."""
    if counts.pop("foreign_headers") and not by_header:
        log.warning(
            "some headers differ from the trip record; such files need reading by header"
        )
    return ExtractSummary(**counts, new_trips=new_trips)


def line_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that count parsed lines for ``summarise_lines``."""
    status = col("verdict")
    return [
        count_if(status == SKIPPED).alias("skipped_lines"),
        count_if(status.isin(*REJECTED)).alias("rejected_lines"),
        count_if(status == VALID).alias("valid_lines"),
        count_if(is_unexpected_header()).alias("foreign_headers"),
    ]


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with ``reason`` and ``bad_column``, ignoring headers and blanks."""
    return filter_rejected_lines(parse_lines(lines))


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Like ``rejected_lines``, but for lines that are already parsed."""
    status = col("verdict")
    rejected = parsed.where(status.isin(*REJECTED)).drop(*TRIP_COLUMNS)
    if "bad_column" not in rejected.columns:
        bad_column = when(status == BAD_VALUE, first_bad_column())
        rejected = rejected.withColumn("bad_column", bad_column)
    metadata_columns = rejected.drop("verdict", "bad_column", "line_text").columns
    return rejected.select(
        *metadata_columns, status.alias("reason"), "bad_column", "line_text"
    )
