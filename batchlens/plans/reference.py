"""Reference SQL for jobs whose result SQL can state exactly.

Files live in ``plans/sql/<job>.sql``; they run in DuckDB over the same
Parquet tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("batchlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("batchlens.plans").joinpath("sql", f"{name}.sql").read_text()
