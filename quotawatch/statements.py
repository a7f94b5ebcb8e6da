"""Reference DuckDB SQL for the jobs, used to validate them on data that fits on one machine.

Each job's query is in the ``sql`` folder next to its module and is named after the job. Queries
favour readability over performance. They reference the input tables by name, and may use the
relations defined in ``plans/sql/common_relations.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_common_relations(query: str) -> str:
    """Wrap a query so it can use ``valid_filings``, ``snapshots`` and the other shared CTEs."""
    common_sql = (
        files("quotawatch.plans")
        .joinpath("sql", "common_relations.sql")
        .read_text("utf-8")
    )
    return f"{common_sql}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL for its default parameters, or None for estimates and models."""
    sql_file = files(job.__module__).joinpath("sql", f"{job.__name__}.sql")
    return (
        with_common_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )
