"""Reference SQL of the reports, written for DuckDB over views named after the tables.

Each ``<report>.sql`` file states independently what the report of that
name returns; the tests compare every report with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name to its reference SQL text."""
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
