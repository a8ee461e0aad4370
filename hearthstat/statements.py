"""Reference SQL for job results, written in DuckDB's dialect against views named after the input tables.

The statements favour clarity over performance, and the tests compare job output against them.
Each job's statement is stored at ``sql/<job>.sql`` in the job's package.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def has_sql_statement(job: Callable) -> bool:
    return _get_sql_path(job).is_file()


def with_shared_ctes(query: str) -> str:
    """Prefix the query with the CTEs shared by all statements."""
    shared_ctes = (files("hearthstat.plans") / "sql" / "shared_tables.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def load_sql_statement(job: Callable) -> str:
    return with_shared_ctes(_get_sql_path(job).read_text("utf-8"))
