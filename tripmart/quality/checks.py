"""Declarative, scored data quality checks for arbitrary tables."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from tripmart.quality import rules
from tripmart.quality.rules import Rules
from tripmart.session import run_concurrently

log = logging.getLogger(__name__)

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
VALIDATION = "validation"

# Aggregate expressions keyed by name.
Measures = Mapping[str, Column]

_PASS_CRITERIA = {
    COMPLETENESS: lambda score: score >= rules.COMPLETENESS_THRESHOLD,
    UNIQUENESS: lambda score: score > rules.UNIQUENESS_THRESHOLD,
    VALIDATION: lambda score: score >= rules.VALIDATION_THRESHOLD,
}


@dataclass(frozen=True)
class Check:
    """A check on ``table``, defined by SQL aggregates for total ``rows`` and violation ``counts``."""

    name: str
    kind: str
    table: str
    counts: Mapping[str, str]
    rows: str = "count(*)"


def not_null_check(name: str, table: str, columns: Sequence[str]) -> Check:
    """Build a completeness check that counts each null in ``columns`` as a violation."""
    counts = {f"null_{column}": f"count_if({column} IS NULL)" for column in columns}
    return Check(name, COMPLETENESS, table, counts)


def uniqueness_check(name: str, table: str, key: str) -> Check:
    """Build a uniqueness check that counts each row after the first per key as a violation."""
    return Check(
        name, UNIQUENESS, table, {"duplicates": f"count(*) - count(DISTINCT {key})"}
    )


def validation_check(
    name: str, table: str, conditions: Rules, weight: str = "1"
) -> Check:
    """Build a validation check that counts rule violations, weighting each row by ``weight``."""
    counts = {
        rule: f"sum(IF({condition}, {weight}, 0))"
        for rule, condition in conditions.items()
    }
    return Check(name, VALIDATION, table, counts, f"sum({weight})")


@dataclass(frozen=True)
class CheckResult:
    """The violation counts of a check, or the ``error`` that prevented it from running."""

    check: Check
    total_rows: int | None = None
    counts: Mapping[str, int] = field(default_factory=dict)
    error: str | None = None

    @property
    def findings(self) -> int | None:
        """The total number of violations across all rules."""
        return None if self.error else sum(self.counts.values())

    @property
    def score(self) -> Fraction | None:
        """Rows minus violations as an exact percentage of total rows, or 0 on error."""
        if self.error:
            return Fraction(0)
        if not self.total_rows:
            return None
        return Fraction(100 * (self.total_rows - self.findings), self.total_rows)

    @property
    def status(self) -> str:
        """PASS or FAIL, or EMPTY for a table without rows."""
        if self.score is None:
            return rules.EMPTY
        return rules.PASS if _PASS_CRITERIA[self.check.kind](self.score) else rules.FAIL


def run_checks(
    spark: SparkSession, load_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> list[CheckResult]:
    """Run uniquely named checks. A check that raises fails without affecting the others."""
    return run_checks_with_measures(spark, load_table, checks, {})[0]


def run_checks_with_measures(
    spark: SparkSession,
    load_table: Callable[[str], DataFrame],
    checks: Sequence[Check],
    measures: Mapping[str, Measures],
) -> tuple[list[CheckResult], dict[str, object]]:
    """Like ``run_checks``, but also return values of per-table ``measures``, or an ``error`` entry.

    A table's checks and measures share one scan. Uniqueness checks run separately, since every
    other aggregate would otherwise be shuffled along with each distinct key.
    """
    checks_by_scan = defaultdict(list, {(table, None): [] for table in measures})
    for check in checks:
        checks_by_scan[
            check.table, check.name if check.kind == UNIQUENESS else None
        ].append(check)

    def run_scan(
        scan_key: tuple[str, str | None],
    ) -> tuple[list[CheckResult], dict[str, object]]:
        table, uniqueness_check_name = scan_key
        scan_measures = {} if uniqueness_check_name else measures.get(table, {})
        return _run_in_single_scan(
            partial(load_table, table), checks_by_scan[scan_key], scan_measures
        )

    results, measure_values = _merge_outcomes(
        run_concurrently(spark, run_scan, checks_by_scan)
    )
    results_by_name = {result.check.name: result for result in results}
    return [results_by_name[check.name] for check in checks], measure_values


def _run_in_single_scan(
    load_table: Callable[[], DataFrame], checks: list[Check], measures: Measures
) -> tuple[list[CheckResult], dict[str, object]]:
    count_exprs = [
        array(*map(expr, [check.rows, *check.counts.values()])) for check in checks
    ]
    try:
        agg_row = load_table().select(*count_exprs, *measures.values()).first()
    except Exception as error:
        retry_args = [([check], {}) for check in checks] + [([], measures)] * bool(
            measures
        )
        if len(retry_args) > 1:
            return _merge_outcomes(
                [_run_in_single_scan(load_table, *args) for args in retry_args]
            )
        log.error(
            "%s could not run: %s",
            checks[0].name if checks else ", ".join(measures),
            error,
        )
        reason = f"{type(error).__name__}: {error}"
        return (
            ([CheckResult(checks[0], error=reason)], {})
            if checks
            else ([], {"error": reason})
        )
    results = [
        CheckResult(
            check,
            row_count or 0,
            {rule: n or 0 for rule, n in zip(check.counts, violations)},
        )
        for check, (row_count, *violations) in zip(checks, agg_row)
    ]
    return results, dict(zip(measures, agg_row[len(checks) :]))


def _merge_outcomes(
    outcomes: Sequence[tuple[list, dict]],
) -> tuple[list[CheckResult], dict[str, object]]:
    results = [result for scan_results, _ in outcomes for result in scan_results]
    return results, {
        name: value for _, measures in outcomes for name, value in measures.items()
    }
