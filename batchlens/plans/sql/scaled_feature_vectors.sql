-- Model features divided by their sample standard deviation (0.0 for a constant position).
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
model AS (SELECT * FROM enriched WHERE fermentation_time IS NOT NULL AND NOT isnan(CAST(fermentation_time AS DOUBLE)) AND temperature IS NOT NULL AND NOT isnan(CAST(temperature AS DOUBLE)) AND ph_level IS NOT NULL AND NOT isnan(CAST(ph_level AS DOUBLE)) AND gravity IS NOT NULL AND NOT isnan(CAST(gravity AS DOUBLE)) AND brew_ratio IS NOT NULL AND NOT isnan(CAST(brew_ratio AS DOUBLE)) AND sales_efficiency IS NOT NULL AND NOT isnan(CAST(sales_efficiency AS DOUBLE)) AND alcohol_content IS NOT NULL AND NOT isnan(CAST(alcohol_content AS DOUBLE)) AND bitterness IS NOT NULL AND NOT isnan(CAST(bitterness AS DOUBLE)) AND color IS NOT NULL AND NOT isnan(CAST(color AS DOUBLE)) AND volume_produced IS NOT NULL AND NOT isnan(CAST(volume_produced AS DOUBLE)) AND loss_during_brewing IS NOT NULL AND NOT isnan(CAST(loss_during_brewing AS DOUBLE)) AND loss_during_fermentation IS NOT NULL AND NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) AND loss_during_bottling_kegging IS NOT NULL AND NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) AND ingredient2 IS NOT NULL AND NOT isnan(CAST(ingredient2 AS DOUBLE)) AND ingredient3 IS NOT NULL AND NOT isnan(CAST(ingredient3 AS DOUBLE)) AND brewhouse_efficiency IS NOT NULL AND NOT isnan(CAST(brewhouse_efficiency AS DOUBLE))),
sd AS (SELECT stddev_samp(CAST(fermentation_time AS DOUBLE)) AS s0,
    stddev_samp(CAST(temperature AS DOUBLE)) AS s1,
    stddev_samp(CAST(ph_level AS DOUBLE)) AS s2,
    stddev_samp(CAST(gravity AS DOUBLE)) AS s3,
    stddev_samp(CAST(brew_ratio AS DOUBLE)) AS s4,
    stddev_samp(CAST(sales_efficiency AS DOUBLE)) AS s5,
    stddev_samp(CAST(alcohol_content AS DOUBLE)) AS s6,
    stddev_samp(CAST(bitterness AS DOUBLE)) AS s7,
    stddev_samp(CAST(color AS DOUBLE)) AS s8,
    stddev_samp(CAST(volume_produced AS DOUBLE)) AS s9,
    stddev_samp(CAST(loss_during_brewing AS DOUBLE)) AS s10,
    stddev_samp(CAST(loss_during_fermentation AS DOUBLE)) AS s11,
    stddev_samp(CAST(loss_during_bottling_kegging AS DOUBLE)) AS s12,
    stddev_samp(CAST(ingredient2 AS DOUBLE)) AS s13,
    stddev_samp(CAST(ingredient3 AS DOUBLE)) AS s14,
    stddev_samp(CAST(brewhouse_efficiency AS DOUBLE)) AS s15 FROM model)
SELECT batch_id, quality_score AS label, [COALESCE(CAST(fermentation_time AS DOUBLE) / NULLIF(s0, 0), 0.0), COALESCE(CAST(temperature AS DOUBLE) / NULLIF(s1, 0), 0.0), COALESCE(CAST(ph_level AS DOUBLE) / NULLIF(s2, 0), 0.0), COALESCE(CAST(gravity AS DOUBLE) / NULLIF(s3, 0), 0.0), COALESCE(CAST(brew_ratio AS DOUBLE) / NULLIF(s4, 0), 0.0), COALESCE(CAST(sales_efficiency AS DOUBLE) / NULLIF(s5, 0), 0.0), COALESCE(CAST(alcohol_content AS DOUBLE) / NULLIF(s6, 0), 0.0), COALESCE(CAST(bitterness AS DOUBLE) / NULLIF(s7, 0), 0.0), COALESCE(CAST(color AS DOUBLE) / NULLIF(s8, 0), 0.0), COALESCE(CAST(volume_produced AS DOUBLE) / NULLIF(s9, 0), 0.0), COALESCE(CAST(loss_during_brewing AS DOUBLE) / NULLIF(s10, 0), 0.0), COALESCE(CAST(loss_during_fermentation AS DOUBLE) / NULLIF(s11, 0), 0.0), COALESCE(CAST(loss_during_bottling_kegging AS DOUBLE) / NULLIF(s12, 0), 0.0), COALESCE(CAST(ingredient2 AS DOUBLE) / NULLIF(s13, 0), 0.0), COALESCE(CAST(ingredient3 AS DOUBLE) / NULLIF(s14, 0), 0.0), COALESCE(CAST(brewhouse_efficiency AS DOUBLE) / NULLIF(s15, 0), 0.0)] AS scaled
FROM model, sd
