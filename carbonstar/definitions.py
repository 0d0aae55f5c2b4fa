"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each package stores them in its ``sql`` folder. The queries favour readability over scalability,
so they serve both as documentation and as a correctness check for the jobs.
They run against views named after the source tables.
"""

from __future__ import annotations

from importlib.resources import files


def with_typed_tables(query: str) -> str:
    """Wrap a query with the typed table definitions (``facts``, ``staff``, ``calendar``, etc.)."""
    typed_tables_sql = _read("sources", "typed_star")
    return f"{typed_tables_sql}SELECT * FROM (\n{query})"


def get_job_sql(package: str, job_name: str) -> str:
    """Return the complete reference query for ``job_name`` in a package such as ``reports``."""
    return with_typed_tables(_read(package, job_name))


def _read(package: str, name: str) -> str:
    return (files("carbonstar") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
