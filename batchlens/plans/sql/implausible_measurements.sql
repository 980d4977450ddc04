-- Measurements more than three quartile ranges outside the quartiles of their beer style.
WITH long AS (
  SELECT batch_id, beer_style, 'fermentation_time' AS parameter, CAST(fermentation_time AS DOUBLE) AS value FROM brew_batches
  UNION ALL
  SELECT batch_id, beer_style, 'temperature' AS parameter, CAST(temperature AS DOUBLE) AS value FROM brew_batches
  UNION ALL
  SELECT batch_id, beer_style, 'ph_level' AS parameter, CAST(ph_level AS DOUBLE) AS value FROM brew_batches
  UNION ALL
  SELECT batch_id, beer_style, 'gravity' AS parameter, CAST(gravity AS DOUBLE) AS value FROM brew_batches
),
readings AS (
  SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)
),
quartiles AS (
  SELECT beer_style, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM readings GROUP BY beer_style, parameter
),
limits AS (
  SELECT beer_style, parameter, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles
)
SELECT r.batch_id, r.beer_style, r.parameter, r.value, l.low, l.high
FROM readings r JOIN limits l ON l.parameter = r.parameter AND l.beer_style IS NOT DISTINCT FROM r.beer_style
WHERE (r.value < l.low AND l.low - r.value >= 1e-9 * abs(l.low)) OR (r.value > l.high AND r.value - l.high >= 1e-9 * abs(l.high))
