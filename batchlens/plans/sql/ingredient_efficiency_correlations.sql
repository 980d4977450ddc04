-- Pearson r among ingredient2, ingredient3 and brewhouse efficiency.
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
agg AS (SELECT count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n0,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) AS r0,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n1,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) AS r1,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n2,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) AS r2 FROM enriched)
SELECT 'ingredient2' AS x, 'ingredient3' AS y, CAST(n0 AS BIGINT) AS n, CASE WHEN n0 >= 2 AND NOT isnan(r0) THEN greatest(-1.0, least(1.0, r0)) END AS r FROM agg
UNION ALL SELECT 'ingredient2' AS x, 'brewhouse_efficiency' AS y, CAST(n1 AS BIGINT) AS n, CASE WHEN n1 >= 2 AND NOT isnan(r1) THEN greatest(-1.0, least(1.0, r1)) END AS r FROM agg
UNION ALL SELECT 'ingredient3' AS x, 'brewhouse_efficiency' AS y, CAST(n2 AS BIGINT) AS n, CASE WHEN n2 >= 2 AND NOT isnan(r2) THEN greatest(-1.0, least(1.0, r2)) END AS r FROM agg
