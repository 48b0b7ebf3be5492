"""Trip validation rules, and the scoring and grading of rule violations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, try_divide, when

from tripmart.functions.labels import CASH, PAYMENT_TYPES, RATE_CODES
from tripmart.functions.trips import DURATION_MINUTES_SQL
from tripmart.schema import CHARGES, DROPOFF, PICKUP

# Maps a rule name to a SQL predicate matching violating rows. A null result is not a violation.
Rules = Mapping[str, str]

NULL_RULES: Rules = {
    "null_total_amount": "total_amount IS NULL",
    "null_fare_amount": "fare_amount IS NULL",
    "null_pickup": f"{PICKUP} IS NULL",
}
REVENUE_RULES: Rules = {
    "negative_revenue": "total_amount < 0",
    "high_revenue_outliers": "total_amount > 1000",
    "negative_fare": "fare_amount < 0",
}
DISTANCE_RULES: Rules = {
    "negative_distance": "trip_distance < 0",
    "extreme_distance": "trip_distance > 100",
}
RANGE_RULES: Rules = {**REVENUE_RULES, **DISTANCE_RULES}
TRIP_RULES: Rules = {**NULL_RULES, **RANGE_RULES}

# Cross-field and record format checks. Violations are reported, not quarantined.
CONSISTENCY_RULES: Rules = {
    "total_not_sum_of_charges": f"abs(rint(1e4 * (total_amount - {' - '.join(CHARGES)}))) > 50",
    "dropoff_not_after_pickup": f"{DROPOFF} <= {PICKUP}",
    "longer_than_12_hours": f"{DURATION_MINUTES_SQL} > 720",
    "faster_than_100_mph": (
        f"{DROPOFF} > {PICKUP} AND 60 * trip_distance > 100 * {DURATION_MINUTES_SQL}"
    ),
    "tip_on_cash_trip": f"payment_type = {CASH} AND tip_amount != 0",
    "unlisted_rate_code": f"ratecodeid NOT IN {tuple(RATE_CODES)}",
    "unlisted_payment_code": f"payment_type NOT IN {tuple(PAYMENT_TYPES)}",
    "unlisted_flag": "store_and_fwd_flag NOT IN ('Y', 'N')",
}

PASS = "PASS"
WARNING = "WARNING"
FAIL = "FAIL"
EMPTY = "EMPTY"

# Passing scores for individual checks, and the minimum overall score for each grade above FAIL.
COMPLETENESS_THRESHOLD = 95
UNIQUENESS_THRESHOLD = 99
VALIDATION_THRESHOLD = 99
GRADE_THRESHOLDS = {PASS: 95, WARNING: 80}


def violates_any_rule(rules: Rules) -> Column:
    """Return whether a row violates at least one rule. Never null."""
    return expr(" OR ".join(f"({rule})" for rule in rules.values())).eqNullSafe(True)


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, in rule order."""
    return concat_ws(",", *(when(expr(rule), name) for name, rule in rules.items()))


def findings(rules: Rules) -> Column:
    """Return an aggregate that counts rule violations. One row can contribute several."""
    return expr(
        "sum(" + " + ".join(f"IF({rule}, 1, 0)" for rule in rules.values()) + ")"
    )


def score(row_count: Column, violation_count: Column) -> Column:
    """Compute the quality score: 100 with no violations, 0 with one per row, null with no rows."""
    return try_divide((row_count - violation_count) * 100, row_count)


def grade(overall_score: Column) -> Column:
    """Map an overall score to its grade."""
    cases = [
        when(overall_score >= threshold, name)
        for name, threshold in GRADE_THRESHOLDS.items()
    ]
    return coalesce(*cases, lit(FAIL))
