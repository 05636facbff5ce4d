"""SQL statements of what jobs return, for checking them with an independent engine.

Each ``<job>.sql`` file lies beside the code of its job and states in plain
SQL what the job returns, over views named after the stored tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def job_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    for path in _ROOT.rglob(f"{name}.sql"):
        return path.read_text()
    raise KeyError(name)


def job_sql_names() -> list[str]:
    """Names of all jobs whose result has an SQL statement."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
