"""Data quality job: score the star schema, assign an overall grade and save a JSON report."""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tripmart.etl.star import DATETIME, FACT_TABLE, TRIP_DISTANCE, Star
from tripmart.functions.decimals import from_hundredths, sum_hundredths
from tripmart.operators.reshape import summarise
from tripmart.quality import rules
from tripmart.quality.checks import (
    Check,
    CheckResult,
    run_checks_with_measures,
    not_null_check,
    validation_check,
    uniqueness_check,
)
from tripmart.quality.profiles import profile_measures
from tripmart.schema import PICKUP
from tripmart.sources.locations import Location
from tripmart.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Derived, not stored: each distance with the number of fact rows that reference it.
DISTANCE_TABLE = "trips_by_distance"

STAR_CHECKS = (
    not_null_check(
        "fact_table_nulls", FACT_TABLE, ("trip_id", "total_amount", "fare_amount")
    ),
    not_null_check("datetime_dim_nulls", DATETIME.table, (DATETIME.id_column, PICKUP)),
    uniqueness_check("duplicate_detection", FACT_TABLE, "trip_id"),
    validation_check("revenue_validation", FACT_TABLE, rules.REVENUE_RULES),
    validation_check(
        "distance_validation", DISTANCE_TABLE, rules.DISTANCE_RULES, weight="trips"
    ),
)


class QualityFailure(RuntimeError):
    """Raised when data quality is too low for downstream jobs."""


@dataclass(frozen=True)
class QualityReport:
    """The results of one run of the quality job."""

    run_at: datetime
    results: Sequence[CheckResult]
    profile: Mapping[str, object]

    @property
    def score(self) -> float | None:
        """The mean check score, rounded half away from zero to two decimal places."""
        scores = [result.score for result in self.results if result.score is not None]
        if not scores:
            return None
        mean = sum(scores) / len(scores)
        return math.copysign(math.floor(abs(mean) * 100 + Fraction(1, 2)), mean) / 100

    @property
    def status(self) -> str:
        """The overall grade."""
        if self.score is None:
            return rules.EMPTY
        return next(
            (
                grade
                for grade, threshold in rules.GRADE_THRESHOLDS.items()
                if self.score >= threshold
            ),
            rules.FAIL,
        )

    def raise_on_failure(self) -> None:
        """Raise ``QualityFailure`` on an overall FAIL, but not on individual check failures."""
        if self.status == rules.FAIL:
            raise QualityFailure(f"the overall quality score is {self.score}")

    def to_json(self) -> str:
        """Serialize the report to JSON."""
        checks = [
            {
                "check": result.check.name,
                "type": result.check.kind,
                "status": result.status,
                "score": _as_float(result.score),
                "details": {"total_rows": result.total_rows, **result.counts},
                "error": result.error,
            }
            for result in self.results
        ]
        document = {
            "timestamp": self.run_at.isoformat(),
            "overall_score": self.score,
            "status": self.status,
            "checks": checks,
            "profile": self.profile,
        }
        return json.dumps(document, indent=2)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check, followed by an 'overall' row."""
        rows = [
            (
                result.check.name,
                result.total_rows,
                result.findings,
                _as_float(result.score),
                result.status,
            )
            for result in self.results
        ]
        return create_small_dataframe(
            spark,
            [*rows, ("overall", None, None, self.score, self.status)],
            "check_name string, total_rows bigint, findings bigint, score double, status string",
        )


def assess_quality(
    spark: SparkSession,
    star: Star,
    report_dir: str,
    checks: Sequence[Check] = STAR_CHECKS,
    strict: bool = True,
) -> QualityReport:
    """Check and profile the star schema, and save the report to a timestamped file.

    An overall FAIL is logged as an error and, if ``strict``, raises after the report is saved.
    """

    def load_table(name: str) -> DataFrame:
        return _trips_by_distance(star) if name == DISTANCE_TABLE else star(name)

    report = QualityReport(
        datetime.now(UTC),
        *run_checks_with_measures(
            spark, load_table, checks, _profile_measures_by_table()
        ),
    )
    path = f"{report_dir}/quality-report-{report.run_at:%Y%m%d-%H%M%S-%f}.json"
    Location(spark, path).publish_text(report.to_json())
    level = logging.ERROR if report.status == rules.FAIL else logging.INFO
    log.log(
        level,
        "quality is %s with a score of %s, see %s",
        report.status,
        report.score,
        path,
    )
    if strict:
        report.raise_on_failure()
    return report


def _trips_by_distance(star: Star) -> DataFrame:
    """Count trips per distance, aggregating first to avoid joining the full fact table."""
    counts_df = summarise(star(FACT_TABLE), TRIP_DISTANCE.id_column, trips=count("*"))
    return counts_df.join(star(TRIP_DISTANCE.table), TRIP_DISTANCE.id_column, "left")


def _profile_measures_by_table() -> dict[str, dict[str, Column]]:
    """Return the trip profile measures, keyed by the table they are computed from."""
    fact_measures = {
        name: expr
        for name, expr in profile_measures().items()
        if name != "avg_distance"
    }
    non_null_count = F.sum(when(col("trip_distance").isNotNull(), col("trips")))
    mean_distance = try_divide(
        sum_hundredths("trip_distance", weight="trips"), non_null_count
    )
    return {
        FACT_TABLE: fact_measures,
        DISTANCE_TABLE: {"avg_distance": from_hundredths(mean_distance)},
    }


def _as_float(score: Fraction | None) -> float | None:
    return None if score is None else float(score)
