"""Resumable end-to-end ETL pipeline: extract, transform, load and verify."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

from tripmart.etl.editions import Edition
from tripmart.etl.extract import extract
from tripmart.etl.journal import FINISHED, RunJournal
from tripmart.etl.load import register_tables
from tripmart.etl.star import STAR_TABLES, read_star_from_folder
from tripmart.etl.transform import transform
from tripmart.quality import rules
from tripmart.quality.report import QualityFailure, QualityReport, assess_quality
from tripmart.sources import catalog
from tripmart.sources.tables import IncompleteTable

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")

EXTRACTED_TABLE = "extracted"
REPORT_FOLDER = "_reports"


class StageFailed(RuntimeError):
    """Raised when a stage exhausts its retries. Downstream stages are not run."""


def run_etl(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    database: str,
    retries: int = 1,
    **options: bool,
) -> dict[str, int]:
    """Build and register a star schema from raw CSV, and return row counts for its eight tables.

    After an interruption or ``StageFailed``, call it again with the same arguments to rerun only
    the incomplete steps. After a finished run it does a full rebuild. See ``EtlRun`` for ``options``.
    """
    return EtlRun(spark, input_path, output_folder, database, **options).complete(
        retries
    )


def _run_with_retries(stage: Callable[[], Outcome], retries: int) -> Outcome:
    try:
        return stage()
    except QualityFailure:
        raise
    except Exception as error:
        if retries <= 0:
            raise StageFailed(f"the {stage.__name__} stage failed: {error}") from error
        log.warning("the %s stage failed and is tried again: %s", stage.__name__, error)
    return _run_with_retries(stage, retries - 1)


@dataclass
class EtlRun:
    """A single ETL run whose stages can be invoked individually by a scheduler.

    A ``gated`` run builds the star schema in a staging folder and publishes it only if its quality
    grade is PASS or WARNING. With ``keep_rejects``, malformed lines are written to ``rejects_path``.
    """

    spark: SparkSession
    input_path: str
    output_folder: str
    database: str
    by_header: bool = False
    lenient: bool = False
    keep_rejects: bool = False
    gated: bool = False

    def __post_init__(self):
        settings = (
            f"{self.by_header=} {self.lenient=} {self.keep_rejects=} {self.gated=}"
        )
        self.journal = RunJournal(
            self.spark, f"{self.output_folder}/_runs", self.input_path, settings
        )
        staging_path = Edition(self.spark, self.output_folder).draft(
            f"run_{self.journal.number}"
        )
        self.build_folder = staging_path if self.gated else self.output_folder
        self.extracted_path = Edition(self.spark, self.build_folder).path(
            EXTRACTED_TABLE
        )
        self.rejects_path = (
            (self.journal.run / "rejects").path if self.keep_rejects else None
        )
        self.report: QualityReport | None = None

    def complete(self, retries: int = 1) -> dict[str, int]:
        """Run all stages in order, retrying each up to ``retries`` times."""
        for stage in (self.extract, self.transform, self.gate, self.load):
            _run_with_retries(stage, retries)
        return _run_with_retries(self.verify, retries)

    def extract(self) -> None:
        """Write the extracted table, unless this run has already written it."""
        if self.journal.is_done(EXTRACTED_TABLE):
            log.info("the extract is already finished")
            return
        paths = self.input_path, self.extracted_path, self.rejects_path
        summary = extract(self.spark, *paths, self.by_header, self.lenient)
        self.journal.record(EXTRACTED_TABLE, summary)

    def transform(self, tables: Sequence[str] = STAR_TABLES) -> None:
        """Write the star schema tables that this run hasn't completed yet.

        Tables overwritten in place are unregistered from the catalog first, so that queries never
        read a partially written table.
        """
        self._require_done(EXTRACTED_TABLE)
        pending = [table for table in tables if not self.journal.is_done(table)]
        for table in () if self.gated else pending:
            catalog.unregister_table(self.spark, self.database, table)
        transform(
            self.spark,
            self.extracted_path,
            self.build_folder,
            pending,
            on_written=self.journal.record,
        )

    def gate(self) -> None:
        """In a gated run, check data quality, then publish or raise ``QualityFailure``."""
        if not self.gated:
            return
        self._require_done(*STAR_TABLES)
        star = read_star_from_folder(self.spark, self.build_folder)
        report_folder = f"{self.output_folder}/{REPORT_FOLDER}"
        self.report = assess_quality(self.spark, star, report_folder, strict=False)
        if self.report.status not in rules.GRADE_THRESHOLDS:
            self.journal.record(FINISHED, self.report.status)
            raise QualityFailure(
                f"not published: the new star's grade is {self.report.status}"
            )
        tables = (EXTRACTED_TABLE, *STAR_TABLES)
        Edition(self.spark, self.output_folder).publish(self.build_folder, tables)

    def load(self) -> None:
        """Register the published star schema. This run must have written all its tables."""
        self._require_done(*STAR_TABLES)
        register_tables(self.spark, self.output_folder, self.database)

    def verify(self) -> dict[str, int]:
        """Check that all eight tables are in the catalog, count their rows and finish the run."""
        self._require_done(*STAR_TABLES)
        missing = set(STAR_TABLES) - set(catalog.list_tables(self.spark, self.database))
        if missing:
            raise IncompleteTable(f"not in the catalog: {', '.join(sorted(missing))}")
        counts = dict(
            catalog.count_rows(self.spark, self.database, STAR_TABLES).collect()
        )
        log.info("%s is ready: %s", self.database, counts)
        self.journal.record(FINISHED, counts)
        return counts

    def _require_done(self, *tables: str) -> None:
        if pending := [table for table in tables if not self.journal.is_done(table)]:
            raise IncompleteTable(f"not written in this run yet: {', '.join(pending)}")
