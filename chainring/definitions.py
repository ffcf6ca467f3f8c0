"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each query specifies a job's expected result, favouring clarity over scalability, and the tests
compare the job against it. It lives in ``sql/<job name>.sql`` next to the job. It reads the raw
tables by name and may use the CTEs in ``operators/sql/clean_tables.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_CLEAN_TABLES_SQL_PATH = (
    Path(__file__).parent / "operators" / "sql" / "clean_tables.sql"
)


def with_clean_table_ctes(query: str) -> str:
    """Prepend the shared clean-table CTEs to make a query self-contained."""
    return f"WITH RECURSIVE {_CLEAN_TABLES_SQL_PATH.read_text()}SELECT * FROM (\n{query}\n)"


def get_sql_definition(job: Callable) -> str | None:
    """Return a job's reference query, or None if it has none (approximate or model-based jobs)."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_clean_table_ctes(path.read_text()) if path.exists() else None
