"""DuckDB statements that state what some jobs return, for testing.

Each ``sql/<job>.sql`` file holds one statement over the input tables
registered as views under their own names; it returns the same rows as the
job function of that name in this package.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Map job function name to its DuckDB statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
