-- Monthly control chart of truncated quality and efficiency with three-sigma limits.
WITH complete AS (
  SELECT * FROM brew_batches
  WHERE batch_id IS NOT NULL
  AND brew_date IS NOT NULL
  AND beer_style IS NOT NULL
  AND sku IS NOT NULL
  AND location IS NOT NULL
  AND fermentation_time IS NOT NULL
  AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND ph_level IS NOT NULL AND NOT isnan(ph_level)
  AND gravity IS NOT NULL AND NOT isnan(gravity)
  AND alcohol_content IS NOT NULL AND NOT isnan(alcohol_content)
  AND bitterness IS NOT NULL
  AND color IS NOT NULL
  AND ingredient_ratio IS NOT NULL
  AND volume_produced IS NOT NULL
  AND total_sales IS NOT NULL AND NOT isnan(total_sales)
  AND quality_score IS NOT NULL AND NOT isnan(quality_score)
  AND brewhouse_efficiency IS NOT NULL AND NOT isnan(brewhouse_efficiency)
  AND loss_during_brewing IS NOT NULL AND NOT isnan(loss_during_brewing)
  AND loss_during_fermentation IS NOT NULL AND NOT isnan(loss_during_fermentation)
  AND loss_during_bottling_kegging IS NOT NULL AND NOT isnan(loss_during_bottling_kegging)
),
split AS (
  SELECT *, string_split(ingredient_ratio, ':') AS _p FROM complete
),
parts AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(_p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(_p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS _i1,
    CASE WHEN regexp_full_match(regexp_replace(_p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(_p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS _i2,
    CASE WHEN regexp_full_match(regexp_replace(_p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(_p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS _i3
  FROM split
),
enriched AS (
  SELECT batch_id, brew_date, beer_style, sku, location, fermentation_time, temperature, ph_level,
    gravity, alcohol_content, bitterness, color, volume_produced, total_sales,
    CAST(trunc(quality_score) AS INTEGER) AS quality_score,
    brewhouse_efficiency, loss_during_brewing, loss_during_fermentation, loss_during_bottling_kegging,
    _i1 AS ingredient1, _i2 AS ingredient2, _i3 AS ingredient3,
    _i1 / NULLIF(_i2 + _i3, 0) AS brew_ratio,
    total_sales / NULLIF(volume_produced, 0) AS sales_efficiency,
    ingredient_ratio AS _ratio
  FROM parts
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END AS brew_ts FROM enriched
),
dated2 AS (
  SELECT *, CAST(brew_ts AS DATE) AS brew_day, CAST(date_trunc('month', brew_ts) AS DATE) AS brew_month FROM dated
),
points AS (
  SELECT 'quality' AS metric, brew_month AS month, avg(CAST(quality_score AS DOUBLE)) AS value, count(*) AS n_rows
  FROM dated2 WHERE brew_month IS NOT NULL GROUP BY brew_month
  UNION ALL
  SELECT 'efficiency', brew_month, avg(brewhouse_efficiency), count(*)
  FROM dated2 WHERE brew_month IS NOT NULL GROUP BY brew_month
)
SELECT metric, month, value, center,
  center - 3 * sigma AS lcl, center + 3 * sigma AS ucl,
  COALESCE(center - 3 * sigma < center + 3 * sigma
    AND (value > center + 3 * sigma OR value < center - 3 * sigma), false) AS out_of_control
FROM (
  SELECT *, avg(value) OVER (PARTITION BY metric) AS center,
    stddev_samp(value) OVER (PARTITION BY metric) AS sigma
  FROM points
) c
