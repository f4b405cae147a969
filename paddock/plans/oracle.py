"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes the same result as the job of that name,
written plainly in SQL over the input tables registered as views under their
own names. The tests run these files in DuckDB and compare the results with
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
