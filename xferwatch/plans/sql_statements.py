"""Plain SQL statements of what some reports compute.

Each ``sql/NAME.sql`` states the report ``NAME`` over tables registered under
their own names.  They are written for DuckDB and serve as an independent check
of the Spark plans; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Reports that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement of one report."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
