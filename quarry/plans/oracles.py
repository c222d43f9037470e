"""Check SQL kept beside the jobs: direct, row-by-row statements of what some
jobs compute, written for DuckDB over the same tables. The tests compare the
Spark jobs with them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_sql() -> dict[str, str]:
    """SQL text per job name, from the ``.sql`` files in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
