"""Data quality profiling: nulls, range violations, type errors and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tripmart.functions import decimals
from tripmart.functions.measures import mean_fare, revenue, revenue_cents, trip_count
from tripmart.operators.reshape import metric_rows, summarise
from tripmart.operators.thinning import key_hash, split_by_keys
from tripmart.quality import rules
from tripmart.schema import RIDE_KEY, TRIP_COLUMNS
from tripmart.sources import raw_csv


def profile_measures() -> dict[str, Column]:
    """Return the aggregate expressions for the trip profile, keyed by name."""
    return {
        "total_trips": trip_count(),
        "total_revenue": revenue(),
        "avg_revenue": mean_fare(),
        "min_revenue": F.round(F.min("total_amount"), 2),
        "max_revenue": F.round(F.max("total_amount"), 2),
        "avg_distance": decimals.mean("trip_distance"),
        "avg_tip": decimals.mean("tip_amount"),
    }


def profile(trips: DataFrame) -> DataFrame:
    """Return one row with trip count, revenue statistics, mean distance and mean tip."""
    return summarise(trips, **profile_measures())


def completeness(trips: DataFrame) -> DataFrame:
    """Compute null counts and completeness per trip column and overall ('all_cells') in one scan."""
    null_exprs = {name: f"count_if({name} IS NULL)" for name in TRIP_COLUMNS}
    counts = [(name, trip_count(), F.expr(expr)) for name, expr in null_exprs.items()]
    counts.append(
        (
            "all_cells",
            trip_count() * len(null_exprs),
            F.expr(" + ".join(null_exprs.values())),
        )
    )
    completeness_pct = rules.score(col("cells"), col("null_cells"))
    status = (
        when(completeness_pct.isNull(), rules.EMPTY)
        .when(completeness_pct >= rules.COMPLETENESS_THRESHOLD, rules.PASS)
        .otherwise(rules.FAIL)
    )
    column_stats = metric_rows(trips, ("column_name", "cells", "null_cells"), counts)
    return column_stats.withColumns(
        {"completeness_pct": completeness_pct, "status": status}
    )


def rule_violations(
    trips: DataFrame, conditions: rules.Rules = rules.RANGE_RULES
) -> DataFrame:
    """Count the trips that violate each rule, and those that violate any rule, in one scan."""
    predicates = {name: F.expr(condition) for name, condition in conditions.items()}
    predicates["any_violation"] = rules.violates_any_rule(conditions)
    counts = [
        (name, trip_count(), count_if(condition))
        for name, condition in predicates.items()
    ]
    return metric_rows(
        trips, ("rule_name", "total_rows", "violations"), counts
    ).withColumn("valid_pct", rules.score(col("total_rows"), col("violations")))


def type_violations(lines: DataFrame) -> DataFrame:
    """Count empty, valid and invalid values per column, for raw lines with 19 fields."""
    matches_type = raw_csv.matches_column_type(col("text"), col("place"))
    fields = raw_csv.explode_fields(lines).withColumn("fits", matches_type)
    counts = summarise(
        fields,
        "place",
        empty_values=count_if(isnull("fits")),
        good_values=count_if("fits"),
        bad_values=count_if(~col("fits")),
        first_bad_line_id=F.min(when(~col("fits"), col("line_id"))),
    )
    column_positions = lines.sparkSession.range(
        len(TRIP_COLUMNS), numPartitions=1
    ).toDF("place")
    return (
        column_positions.join(counts, "place", "left")
        .fillna(0, ["empty_values", "good_values", "bad_values"])
        .select(
            raw_csv.column_name(col("place")).alias("column_name"), *counts.columns[1:]
        )
    )


def find_duplicate_rides(trips: DataFrame) -> DataFrame:
    """Return duplicated rides with their record count, distinct version count and net amount.

    Only a hash of each ride key is shuffled to detect duplicates. These are aggregated in two
    stages, exact duplicates and then distinct versions, so no task collects all of a ride's rows.
    """
    rides = trips.dropna(subset=RIDE_KEY)
    key_counts = rides.groupBy(key_hash(RIDE_KEY)).count()
    duplicates, _ = split_by_keys(rides, RIDE_KEY, key_counts.where("count > 1"))
    versions = summarise(
        duplicates,
        *TRIP_COLUMNS,
        records=trip_count(),
        first_trip_id=F.min("trip_id"),
        cents=revenue_cents(),
    )
    return summarise(
        versions,
        *RIDE_KEY,
        records=F.sum("records"),
        versions=count("*"),
        first_trip_id=F.min("first_trip_id"),
        net_amount=decimals.from_hundredths(decimals.merged("cents")),
    ).where("records > 1")
