"""Reference SQL for validating the built-in queries against another engine.

Each query's reference SQL is in a file named after the query, in the ``sql`` directory next to its
module. The SQL targets DuckDB, reads views named after the input tables, and may use the shared
CTEs in ``crosscheck.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_CTES_PATH = Path(__file__).with_suffix(".sql")


def get_expected_sql(query: Callable) -> str | None:
    """Return self-contained reference SQL for the query, or None if it has no reference file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Wrap ``statement`` in a subquery and prepend the shared CTEs from ``crosscheck.sql``."""
    return (
        f"{SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )
