"""Structured Streaming jobs over delivered export files.

The landing folder receives delivery files holding export lines with their
provenance (``file_name``, ``line_no``, ``line``, ``arrived_at``).  Jobs read
it as a file stream with that declared schema, drop re-delivered files,
parse lines with the batch parser and keep their progress in a checkpoint,
so a stopped job resumes without losing or repeating a delivery.
"""
