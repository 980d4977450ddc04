-- One copy of each distinct batch record.
SELECT DISTINCT * FROM brew_batches
