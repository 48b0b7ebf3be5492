"""Scheduled incremental extract that appends deduplicated trips from newly landed CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tripmart.etl.extract import (
    ExtractSummary,
    line_count_aggregates,
    parse_text,
    summarise_lines,
)
from tripmart.incremental.ledger import append_new_trips
from tripmart.incremental.star_merge import catch_up_star, read_fact_ids
from tripmart.sources.raw_csv import SKIPPED, VALID
from tripmart.sources.streams import file_stream, start
from tripmart.sources.tables import create_if_missing
from tripmart.workspace import cached

log = logging.getLogger(__name__)


def ingest_new_files(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    checkpoint: str,
    star_folder: str | None = None,
    by_header: bool = False,
    lenient: bool = False,
) -> list[ExtractSummary]:
    """Append trips from files that landed since the last run to an extracted table.

    If ``star_folder`` is set, also merge them, with the same ids, into the star schema built from
    this table. ``checkpoint`` tracks processed files. An interrupted batch is replayed and appends
    only the missing trips. Returns one summary per batch, or an empty list if no files are new.
    See ``parse_text`` for ``by_header`` and ``lenient``.
    """
    summaries = []
    header_text_only = {"line_text": when(col("verdict") == SKIPPED, col("line_text"))}

    def process_batch(batch_df: DataFrame) -> None:
        used_ids = (
            read_fact_ids(batch_df.sparkSession, star_folder) if star_folder else None
        )
        with cached(
            parse_text(batch_df, by_header, lenient).withColumns(header_text_only)
        ) as parsed:
            counts = parsed.agg(*line_count_aggregates()).first().asDict()
            append_result = append_new_trips(
                parsed.where(col("verdict") == VALID), table_path, used_ids
            )
        summaries.append(
            summarise_lines(counts, append_result.new_trips, by_header or lenient)
        )
        log.info("ingested into %s: %s", table_path, summaries[-1])
        if star_folder:
            catch_up_star(spark, table_path, star_folder, append_result.dates)

    create_if_missing(spark, table_path)
    stream_df = file_stream(spark).text(landing_folder).select("value", "_metadata")
    start(stream_df, process_batch, checkpoint).awaitTermination()
    return summaries
