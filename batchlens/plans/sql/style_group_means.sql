-- Per stored beer style, mean brewing parameters, quality and sales over raw rows.
SELECT beer_style, CAST(count(*) AS BIGINT) AS n_rows,
    avg(CAST(fermentation_time AS DOUBLE)) AS mean_fermentation_time, avg(temperature) AS mean_temperature,
    avg(ph_level) AS mean_ph_level, avg(gravity) AS mean_gravity,
    avg(quality_score) AS mean_quality_score, avg(total_sales) AS mean_total_sales
  FROM brew_batches GROUP BY beer_style
