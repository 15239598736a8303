"""Reference SQL of the jobs, kept beside them as ``<job>.sql`` files.

Each file states a job's result in plain SQL over the data folder's tables
(registered as views under their own names); tests run it on DuckDB and
compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
