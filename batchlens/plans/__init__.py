"""Named jobs over the brewery tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
Parquet tables of ``base_dir`` and composes the operators.  Jobs whose
result SQL can state exactly have a reference query in ``plans/sql``
(DuckDB dialect, tables registered as views under their names), used by
the tests.
"""

from batchlens.plans.reference import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
