"""Separate invalid trips from valid ones and persist both."""

import logging

from pyspark.sql import DataFrame

from tripmart.quality.rules import (
    TRIP_RULES,
    Rules,
    violates_any_rule,
    violated_rule_names,
)
from tripmart.session import run_concurrently
from tripmart.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def split(trips: DataFrame, rules: Rules = TRIP_RULES) -> tuple[DataFrame, DataFrame]:
    """Split trips into valid and invalid rows, listing the violated rules in ``reasons``."""
    is_invalid = violates_any_rule(rules)
    return trips.where(~is_invalid), trips.where(is_invalid).withColumn(
        "reasons", violated_rule_names(rules)
    )


def quarantine(
    trips: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    rules: Rules = TRIP_RULES,
) -> DataFrame:
    """Overwrite the accepted and quarantine tables, and return the stored quarantine table."""
    spark = trips.sparkSession
    valid_df, invalid_df = split(trips, rules)
    outputs = [(valid_df, accepted_path), (invalid_df, quarantine_path)]
    counts = run_concurrently(spark, lambda output: write_table(*output), outputs)
    log.info("%d trips accepted, %d quarantined", *counts)
    return read_table(spark, quarantine_path, invalid_df.schema)
