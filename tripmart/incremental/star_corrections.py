"""Apply trip corrections to a persisted star schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripmart.etl.star import FACT_TABLE, read_star_from_folder
from tripmart.etl.transform import build_fact_for_star, revise_star
from tripmart.functions.trips import pickup_date
from tripmart.incremental.star_merge import append_new_members, get_ledger_path
from tripmart.operators.dedup import get_latest_records
from tripmart.operators.thinning import exclude_keys
from tripmart.schema import CORRECTION_ORDER, TRIP_CORRECTIONS
from tripmart.sources.dated import count_rows_by_date
from tripmart.sources.tables import append_rows, read_table
from tripmart.workspace import staged

log = logging.getLogger(__name__)

APPLIED_CORRECTIONS_SCHEMA = StructType(
    [TRIP_CORRECTIONS[name] for name in ("trip_id", *CORRECTION_ORDER)]
)


def apply_star_corrections(corrections: DataFrame, star_folder: str) -> int:
    """Upsert each trip's latest correction into the fact table and return the number applied.

    Dimension members are append-only and written before the new fact snapshot is published, so
    readers never see orphaned keys. Applied versions are recorded to filter out stale and duplicate
    corrections. They are written last, so an interrupted run simply reapplies its corrections. The
    whole fact table is rewritten, though not shuffled, so group corrections into daily batches.
    """
    spark = corrections.sparkSession
    ledger_path = get_ledger_path(spark, star_folder, "corrections")
    applied = read_table(spark, ledger_path, APPLIED_CORRECTIONS_SCHEMA).withColumn(
        "is_applied", lit(True)
    )
    all_corrections = corrections.unionByName(applied, allowMissingColumns=True)
    latest = get_latest_records(
        all_corrections, "trip_id", [*CORRECTION_ORDER, "is_applied"]
    )
    with staged(latest.where("is_applied IS NULL")) as pending:
        row_counts = count_rows_by_date(pending, pickup_date())
        if row_counts:
            append_new_members(pending, star_folder, row_counts.keys())
            unchanged_facts = exclude_keys(
                read_star_from_folder(spark, star_folder)(FACT_TABLE),
                "trip_id",
                pending,
            )
            revise_star(
                star_folder,
                {
                    FACT_TABLE: unchanged_facts.unionByName(
                        build_fact_for_star(pending, star_folder)
                    )
                },
            )
            append_rows(pending.select(APPLIED_CORRECTIONS_SCHEMA.names), ledger_path)
    log.info("corrected %d trips in %s", sum(row_counts.values()), star_folder)
    return sum(row_counts.values())
