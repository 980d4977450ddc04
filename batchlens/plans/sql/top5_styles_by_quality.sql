-- The five styles with the highest mean quality score over raw rows.
WITH g AS (
  SELECT beer_style, CAST(count(*) AS BIGINT) AS n_rows,
    avg(CAST(fermentation_time AS DOUBLE)) AS mean_fermentation_time, avg(temperature) AS mean_temperature,
    avg(ph_level) AS mean_ph_level, avg(gravity) AS mean_gravity,
    avg(quality_score) AS mean_quality_score, avg(total_sales) AS mean_total_sales
  FROM brew_batches GROUP BY beer_style
)
SELECT CAST(row_number() OVER (ORDER BY mean_quality_score DESC NULLS LAST, beer_style ASC NULLS FIRST) AS INTEGER) AS rank,
  beer_style, n_rows, mean_fermentation_time, mean_temperature, mean_ph_level, mean_gravity,
  mean_quality_score, mean_total_sales
FROM g
ORDER BY mean_quality_score DESC NULLS LAST, beer_style ASC NULLS FIRST
LIMIT 5
