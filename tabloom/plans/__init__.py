"""Jobs over a dataset folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

Some jobs have a DuckDB statement of what they return, kept as a ``.sql`` file
beside the job's module and used by the tests as an independent check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


def _sql_files() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def statement_sql(name: str) -> str:
    """The DuckDB statement stored as ``<name>.sql`` beside its job."""
    return _sql_files()[name].read_text()


def statement_sql_names() -> list[str]:
    return sorted(_sql_files())
