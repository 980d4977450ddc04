-- Rows and share of every value of each category column in the enriched table.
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
stacked AS (
  SELECT 'beer_style' AS "column", beer_style AS value FROM enriched
  UNION ALL SELECT 'sku', sku FROM enriched
  UNION ALL SELECT 'location', location FROM enriched
),
counts AS (SELECT "column", value, CAST(count(*) AS BIGINT) AS n FROM stacked GROUP BY ALL)
SELECT "column", value, n, n / sum(n) OVER (PARTITION BY "column") AS share FROM counts
