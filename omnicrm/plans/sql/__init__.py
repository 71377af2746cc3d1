"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file beside this module computes the result of the job of
that name over the raw tables, registered as views under their table names.
The test suite runs them with DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
