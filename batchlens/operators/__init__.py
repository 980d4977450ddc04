"""DataFrame -> DataFrame operators over batch-shaped tables.

Operators take column names as parameters; only ``batchlens.schema`` and
``batchlens.plans`` know the brewery tables.  Nothing here collects fact
rows to the driver.
"""
