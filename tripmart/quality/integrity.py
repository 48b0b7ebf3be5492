"""Referential integrity checks and source reconciliation for a stored star schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tripmart.etl.star import DIMENSIONS, FACT_TABLE, Dimension, Star
from tripmart.functions.keys import fingerprint
from tripmart.functions.labels import payment_name, rate_name
from tripmart.operators.reshape import metric_rows, summarise
from tripmart.operators.thinning import key_hash, split_by_keys
from tripmart.quality.report import QualityFailure
from tripmart.sources.tables import create_small_dataframe
from tripmart.workspace import materialize


def reference_counts(star: Star) -> DataFrame:
    """Count members, fact rows by foreign key status, and duplicate or unused ids per dimension."""
    return reduce(
        DataFrame.union, (_count_references(star, dim) for dim in DIMENSIONS.values())
    )


def require_integrity(star: Star) -> DataFrame:
    """Return ``reference_counts``, raising ``QualityFailure`` on orphaned keys or duplicate ids."""
    counts = reference_counts(star)
    rows = counts.collect()
    errors = [
        f"{row.dimension}: {row.orphan_refs} orphaned references, {row.repeated_ids} repeated ids"
        for row in rows
        if row.orphan_refs or row.repeated_ids
    ]
    if errors:
        raise QualityFailure("; ".join(errors))
    return create_small_dataframe(counts.sparkSession, rows, counts.schema)


def reconcile(trips: DataFrame, wide_view: DataFrame) -> DataFrame:
    """Count the source values ``kept``, ``lost`` or ``changed`` in the star schema, per column.

    A valid star schema changes no values, and loses a timestamp or coordinate only when the other
    value in its pair is null. Missing and unexpected trips are reported in the ``trip_id`` row.

    Trips are first compared by a 64-bit row hash, with a collision probability of 1 in 2**64. Only
    mismatched trips are shuffled in full for the column-level comparison.
    """
    source = trips.select("*", payment_name(), rate_name())
    common_columns = [name for name in source.columns if name in wide_view.columns]
    dfs = (source, wide_view)
    digest = fingerprint(common_columns).alias("digest")

    digests = _full_join_trips(*(df.select("trip_id", digest) for df in dfs))
    trip_id_hash = key_hash(["bigint(coalesce(given.trip_id, found.trip_id))"])
    mismatch_key = when(
        F.expr("NOT given.digest <=> found.digest"), trip_id_hash
    ).alias("key_hash")
    pair_counts = materialize(summarise(digests, mismatch_key, pairs=count("*")))
    total_pairs = pair_counts.agg(zeroifnull(F.sum("pairs"))).first()[0]

    mismatches = pair_counts.where("key_hash IS NOT NULL")
    joined = _full_join_trips(
        *(split_by_keys(df, ["bigint(trip_id)"], mismatches)[0] for df in dfs)
    )
    counts = []
    for name in common_columns:
        expected = col(f"given.{name}")
        actual = col(f"found.{name}")
        lost = count_if(expected.isNotNull() & actual.isNull())
        changed = count_if(actual.isNotNull() & ~expected.eqNullSafe(actual))
        counts.append((name, total_pairs - lost - changed, lost, changed))
    return metric_rows(joined, ("column_name", "kept", "lost", "changed"), counts)


def _full_join_trips(source: DataFrame, target: DataFrame) -> DataFrame:
    join_condition = F.expr("given.trip_id = found.trip_id")
    return source.alias("given").join(target.alias("found"), join_condition, "full")


def _count_references(star: Star, dimension: Dimension) -> DataFrame:
    """Count references to a dimension, using a union and aggregation to avoid a skewed join."""
    key = f"{dimension.id_column} AS id"
    fact_keys = star(FACT_TABLE).selectExpr(key, "1 AS refs", "0 AS holders")
    dimension_keys = star(dimension.table).selectExpr(key, "0 AS refs", "1 AS holders")
    all_keys = fact_keys.union(dimension_keys)
    counts_by_id = summarise(
        all_keys, "id", refs=F.sum("refs"), holders=F.sum("holders")
    )
    count_exprs = {
        "members": "holders",
        "null_refs": "IF(id IS NULL, refs, 0)",
        "linked_refs": "IF(id IS NOT NULL AND holders > 0, refs, 0)",
        "orphan_refs": "IF(id IS NOT NULL AND holders = 0, refs, 0)",
        "repeated_ids": "IF(id IS NULL, holders, greatest(holders - 1, 0))",
        "unused_members": "IF(id IS NULL OR refs = 0, holders, 0)",
    }
    sum_exprs = [
        f"zeroifnull(sum({expr})) AS {name}" for name, expr in count_exprs.items()
    ]
    return counts_by_id.selectExpr(f"'{dimension.table}' AS dimension", *sum_exprs)
