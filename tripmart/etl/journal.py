"""Persist the progress of an ETL run so that it can be resumed."""

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tripmart.sources.locations import Location
from tripmart.sources.raw_csv import READ_OPTIONS

STARTED = "started"
FINISHED = "finished"


class RunJournal:
    """Track progress with one numbered folder per run and one marker file per completed step.

    Opening the journal resumes the latest run if it is unfinished, has the same ``settings``
    and its input is unchanged or no longer present. Otherwise it starts a new run from scratch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, input_path: str, settings: str = ""
    ):
        runs_root = Location(spark, folder)
        fingerprint = _fingerprint_files(spark, input_path)
        self.number = max(map(int, runs_root.folders()), default=0)
        self.run = runs_root / f"{self.number:06d}"
        if not self._can_continue(fingerprint, settings):
            self.number += 1
            self.run = runs_root / f"{self.number:06d}"
            self.record(STARTED, f"{fingerprint}\n{settings}")

    def is_done(self, step: str) -> bool:
        """Return whether this run has completed ``step``."""
        return (self.run / step).exists()

    def record(self, step: str, result: object = "") -> None:
        """Mark a step as completed. Call this only after its output is committed."""
        (self.run / step).publish_text(str(result))

    def _can_continue(self, fingerprint: str | None, settings: str) -> bool:
        if self.is_done(FINISHED) or not self.is_done(STARTED):
            return False
        saved_fingerprint, _, saved_settings = (
            (self.run / STARTED).read_text().partition("\n")
        )
        return fingerprint in (None, saved_fingerprint) and settings == saved_settings


def _fingerprint_files(spark: SparkSession, path: str) -> str | None:
    """Hash file paths, sizes and mtimes. Return None if there are no files, e.g. once archived."""
    try:
        files = spark.read.format("binaryFile").options(**READ_OPTIONS).load(path)
    except AnalysisException:
        return None
    count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files, digest {digest}" if count else None
