"""Reference SQL for the batch jobs, kept beside them as ``<job>.sql`` files.

Each file is a DuckDB query over the service's tables registered as views under
their own names.  It restates what a job returns straight from the table rules,
sharing no code with the Spark implementation, and is used to test the jobs.
``{click_records}`` in a query stands for the common table expressions of
``shared/click_records.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql_names(folder: Path = _HERE) -> list[str]:
    """Names of the jobs that have a reference query in ``folder``."""
    return sorted(p.stem for p in folder.glob("*.sql"))


def reference_sql(name: str, folder: Path = _HERE) -> str:
    """The complete reference query of job ``name``."""
    clicks = (_HERE / "shared" / "click_records.sql").read_text(encoding="utf-8").rstrip()
    return (folder / f"{name}.sql").read_text(encoding="utf-8").replace("{click_records}", clicks)
