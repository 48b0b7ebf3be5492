"""Run SQL scripts against the registered star schema and save each result as CSV."""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import resources
from itertools import groupby
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripmart.session import (
    CACHE_COALESCE_SETTINGS,
    run_concurrently,
    temporary_settings,
)
from tripmart.sources.exports import export_csv
from tripmart.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

BUNDLED_SCRIPTS = ("verification", "analytics", "kpis")

SAVED = "saved"
EXECUTED = "executed"
FAILED = "failed"

OUTCOME_SCHEMA = (
    "script string, statement_no int, name string, status string, "
    "row_count bigint, column_count int, error string"
)

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(f"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_PREAMBLE = re.compile(rf"(?:{_COMMENT}|[\s(])*", re.DOTALL)
_NAME = re.compile(r"--\s*name:\s*(\w+)")
_QUERY_START = re.compile(r"(SELECT|WITH|VALUES|TABLE|SHOW|DESCRIBE)\b", re.IGNORECASE)
_DML_KEYWORDS = re.compile(r"\b(INSERT|MERGE|UPDATE|DELETE)\b", re.IGNORECASE)


class Statement(NamedTuple):
    """A single SQL statement. A preceding ``-- name: x`` comment names its result."""

    number: int
    name: str
    text: str
    only_reads: bool


def load_bundled_scripts(names: Sequence[str] = BUNDLED_SCRIPTS) -> dict[str, str]:
    """Load bundled scripts, wrapped by the setup and teardown scripts for their inputs.

    The scripts query the registered star schema and its detail view.
    """
    folder = resources.files("tripmart.scripts")
    ordered_names = ("prepare", *names, "release")
    return {
        name: (folder / f"{name}.sql").read_text(encoding="utf-8")
        for name in ordered_names
    }


def split_script(script: str) -> list[Statement]:
    """Split a script into statements on semicolons outside quotes and comments."""
    statements: list[Statement] = []
    for text in _STATEMENT_PATTERN.findall(script):
        preamble = _PREAMBLE.match(text)[0]
        body = text.removeprefix(preamble)
        if body:
            name_match = _NAME.search(preamble)
            is_read_only = bool(_QUERY_START.match(body)) and not _DML_KEYWORDS.search(
                body
            )
            name = name_match[1] if name_match else "statement"
            statements.append(
                Statement(len(statements) + 1, name, text.strip(), is_read_only)
            )
    return statements


def run_scripts(
    spark: SparkSession,
    database: str,
    output_folder: str,
    scripts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``scripts``, a mapping of name to SQL text, with ``database`` as the current database.

    Results are written to ``<output_folder>/<script>/<number>_<name>``. Consecutive read-only
    queries run concurrently; all other statements run sequentially. Failures are reported without
    aborting the script. Returns one row per statement with its status and result size.
    """
    outcomes = []
    with _use_database(spark, database), temporary_settings(
        spark, CACHE_COALESCE_SETTINGS
    ):
        for script_name, text in (
            load_bundled_scripts() if scripts is None else scripts
        ).items():
            outcomes += _run_script(
                spark, script_name, text, f"{output_folder}/{script_name}"
            )
    return create_small_dataframe(spark, outcomes, OUTCOME_SCHEMA)


def _run_script(
    spark: SparkSession, script_name: str, text: str, folder: str
) -> list[tuple]:
    def execute(statement: Statement) -> tuple:
        metadata = (script_name, statement.number, statement.name)
        try:
            result = spark.sql(statement.text)
            if not result.columns:
                return *metadata, EXECUTED, None, None, None
            row_count = export_csv(
                result, f"{folder}/{statement.number:02d}_{statement.name}"
            )
        except (PySparkException, Py4JJavaError) as error:
            log.error("%s, statement %d (%s) failed: %s", *metadata, error)
            return *metadata, FAILED, None, None, str(error).strip().partition("\n")[0]
        log.info("%s, statement %d (%s): %d rows", *metadata, row_count)
        return *metadata, SAVED, row_count, len(result.columns), None

    outcomes: list[tuple] = []
    for is_read_only, batch in groupby(
        split_script(text), lambda statement: statement.only_reads
    ):
        outcomes += (
            run_concurrently(spark, execute, batch)
            if is_read_only
            else map(execute, batch)
        )
    return outcomes


@contextmanager
def _use_database(spark: SparkSession, database: str) -> Iterator[None]:
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
