-- Count, mean, sample deviation and extremes of the brewing parameters over raw rows.
SELECT 'fermentation_time' AS "column", CAST(count(CAST(fermentation_time AS DOUBLE)) AS BIGINT) AS n, avg(CAST(fermentation_time AS DOUBLE)) AS mean, stddev_samp(CAST(fermentation_time AS DOUBLE)) AS stddev, min(CAST(fermentation_time AS DOUBLE)) AS min, max(CAST(fermentation_time AS DOUBLE)) AS max FROM brew_batches
UNION ALL
SELECT 'temperature' AS "column", CAST(count(CAST(temperature AS DOUBLE)) AS BIGINT) AS n, avg(CAST(temperature AS DOUBLE)) AS mean, stddev_samp(CAST(temperature AS DOUBLE)) AS stddev, min(CAST(temperature AS DOUBLE)) AS min, max(CAST(temperature AS DOUBLE)) AS max FROM brew_batches
UNION ALL
SELECT 'ph_level' AS "column", CAST(count(CAST(ph_level AS DOUBLE)) AS BIGINT) AS n, avg(CAST(ph_level AS DOUBLE)) AS mean, stddev_samp(CAST(ph_level AS DOUBLE)) AS stddev, min(CAST(ph_level AS DOUBLE)) AS min, max(CAST(ph_level AS DOUBLE)) AS max FROM brew_batches
UNION ALL
SELECT 'gravity' AS "column", CAST(count(CAST(gravity AS DOUBLE)) AS BIGINT) AS n, avg(CAST(gravity AS DOUBLE)) AS mean, stddev_samp(CAST(gravity AS DOUBLE)) AS stddev, min(CAST(gravity AS DOUBLE)) AS min, max(CAST(gravity AS DOUBLE)) AS max FROM brew_batches
