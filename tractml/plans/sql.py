"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``.sql`` file beside this module computes, over views named after the tables, the
same rows as the job of the same name, in any SQL engine with MD5, window functions and
UNPIVOT (written for DuckDB). The tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SOURCES = _HERE.parent / "sources"


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``, kept beside the job it states (plans or sources)."""
    for folder in (_HERE, _SOURCES):
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)
