"""batchlens: production-batch analytics on Spark.

Operators take and return DataFrames and never collect fact rows to the
driver.  ``batchlens.plans`` composes them into named jobs over the brewery
tables (batch records, pending batches and the raw CSV export lines).
"""

__version__ = "0.1.0"
