"""SQL statements of the named jobs' results, one ``sql/<job>.sql`` file per job.

Each file is a DuckDB query over views named after the tables. It states what
its job returns, independently of how the job computes it, and the tests
compare the two results row by row.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """``job name -> SQL`` for every job whose result SQL can state."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
