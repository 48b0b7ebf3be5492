"""Trip version history with validity intervals (SCD Type 2) for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmart.operators.numbering import with_running_total
from tripmart.operators.thinning import key_hash, split_by_keys
from tripmart.schema import CORRECTION_ORDER, TRIP_COLUMNS
from tripmart.workspace import materialize

VERSION_KEY = ["trip_id", "version_no"]


def build_version_history(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each trip with its ``valid_from`` and ``valid_to``.

    The original is version 0 and corrections start at 1. A null bound is open-ended. A window per
    trip would sort all versions of a heavily corrected trip in one task, so the keys are numbered
    across tasks and joined to their successors by version number. Trips without corrections are
    not shuffled.
    """
    keys = corrections.select("trip_id", *CORRECTION_ORDER).distinct()
    ranked = with_running_total(keys, CORRECTION_ORDER, lit(1), ["trip_id"])
    versioned_keys = materialize(
        ranked.selectExpr(*keys.columns, "weight_before + 1 AS version_no")
    )
    end_times = versioned_keys.selectExpr(
        "trip_id", "version_no - 1 AS version_no", "corrected_at AS valid_to"
    )

    correction_values = corrections.select(
        "correction_id", *TRIP_COLUMNS
    ).dropDuplicates(["correction_id"])
    correction_versions = versioned_keys.join(end_times, VERSION_KEY, "left").join(
        correction_values, "correction_id"
    )
    originals = trips.withColumn("version_no", lit(0))
    join_keys = ["trip_id"]
    corrected, uncorrected = split_by_keys(
        originals, join_keys, versioned_keys.select(key_hash(join_keys))
    )
    return (
        correction_versions.withColumnRenamed("corrected_at", "valid_from")
        .unionByName(
            corrected.join(end_times, VERSION_KEY, "left"), allowMissingColumns=True
        )
        .unionByName(uncorrected, allowMissingColumns=True)
        .select(*VERSION_KEY, "correction_id", "valid_from", "valid_to", *TRIP_COLUMNS)
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the trips at ``timestamp`` from ``build_version_history`` output."""
    timestamp_literal = f"TIMESTAMP_NTZ '{timestamp}'"
    is_valid = f"(valid_from > {timestamp_literal} OR valid_to <= {timestamp_literal}) IS NOT TRUE"
    return history.where(is_valid).select("trip_id", *TRIP_COLUMNS)
