-- Pearson r of every ordered pair among the 16 features and the truncated quality.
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
agg AS (SELECT count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL) AS n0,
  corr(CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r0,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL) AS n1,
  corr(CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r1,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL) AS n2,
  corr(CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r2,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL) AS n3,
  corr(CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r3,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL) AS n4,
  corr(CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r4,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL) AS n5,
  corr(CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r5,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n6,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r6,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n7,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r7,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n8,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r8,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n9,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r9,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n10,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r10,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n11,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r11,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n12,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r12,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n13,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r13,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n14,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r14,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n15,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(fermentation_time AS DOUBLE)) THEN CAST(fermentation_time AS DOUBLE) END) AS r15,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL) AS n16,
  corr(CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r16,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL) AS n17,
  corr(CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r17,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL) AS n18,
  corr(CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r18,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL) AS n19,
  corr(CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r19,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL) AS n20,
  corr(CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r20,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n21,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r21,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n22,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r22,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n23,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r23,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n24,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r24,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n25,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r25,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n26,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r26,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n27,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r27,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n28,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r28,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n29,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r29,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n30,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(temperature AS DOUBLE)) THEN CAST(temperature AS DOUBLE) END) AS r30,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL) AS n31,
  corr(CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r31,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL) AS n32,
  corr(CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r32,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL) AS n33,
  corr(CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r33,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL) AS n34,
  corr(CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r34,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n35,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r35,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n36,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r36,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n37,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r37,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n38,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r38,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n39,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r39,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n40,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r40,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n41,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r41,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n42,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r42,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n43,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r43,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n44,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ph_level AS DOUBLE)) THEN CAST(ph_level AS DOUBLE) END) AS r44,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL) AS n45,
  corr(CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r45,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL) AS n46,
  corr(CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r46,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL) AS n47,
  corr(CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r47,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n48,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r48,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n49,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r49,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n50,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r50,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n51,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r51,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n52,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r52,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n53,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r53,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n54,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r54,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n55,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r55,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n56,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r56,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n57,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(gravity AS DOUBLE)) THEN CAST(gravity AS DOUBLE) END) AS r57,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL) AS n58,
  corr(CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r58,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL) AS n59,
  corr(CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r59,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n60,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r60,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n61,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r61,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n62,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r62,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n63,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r63,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n64,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r64,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n65,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r65,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n66,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r66,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n67,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r67,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n68,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r68,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n69,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brew_ratio AS DOUBLE)) THEN CAST(brew_ratio AS DOUBLE) END) AS r69,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL) AS n70,
  corr(CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r70,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n71,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r71,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n72,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r72,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n73,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r73,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n74,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r74,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n75,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r75,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n76,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r76,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n77,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r77,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n78,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r78,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n79,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r79,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n80,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(sales_efficiency AS DOUBLE)) THEN CAST(sales_efficiency AS DOUBLE) END) AS r80,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL) AS n81,
  corr(CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r81,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n82,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r82,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n83,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r83,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n84,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r84,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n85,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r85,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n86,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r86,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n87,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r87,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n88,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r88,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n89,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r89,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n90,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(alcohol_content AS DOUBLE)) THEN CAST(alcohol_content AS DOUBLE) END) AS r90,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL) AS n91,
  corr(CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r91,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n92,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r92,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n93,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r93,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n94,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r94,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n95,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r95,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n96,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r96,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n97,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r97,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n98,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r98,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n99,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(bitterness AS DOUBLE)) THEN CAST(bitterness AS DOUBLE) END) AS r99,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL) AS n100,
  corr(CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r100,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n101,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r101,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n102,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r102,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n103,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r103,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n104,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r104,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n105,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r105,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n106,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r106,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n107,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(color AS DOUBLE)) THEN CAST(color AS DOUBLE) END) AS r107,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL) AS n108,
  corr(CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r108,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n109,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r109,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n110,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r110,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n111,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r111,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n112,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r112,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n113,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r113,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n114,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(volume_produced AS DOUBLE)) THEN CAST(volume_produced AS DOUBLE) END) AS r114,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL) AS n115,
  corr(CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) AS r115,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n116,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) AS r116,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n117,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) AS r117,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n118,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) AS r118,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n119,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) AS r119,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n120,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_brewing AS DOUBLE)) THEN CAST(loss_during_brewing AS DOUBLE) END) AS r120,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL) AS n121,
  corr(CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) AS r121,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n122,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) AS r122,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n123,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) AS r123,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n124,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) AS r124,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n125,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_fermentation AS DOUBLE)) THEN CAST(loss_during_fermentation AS DOUBLE) END) AS r125,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL) AS n126,
  corr(CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) AS r126,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n127,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) AS r127,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n128,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) AS r128,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n129,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(loss_during_bottling_kegging AS DOUBLE)) THEN CAST(loss_during_bottling_kegging AS DOUBLE) END) AS r129,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL) AS n130,
  corr(CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) AS r130,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n131,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) AS r131,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n132,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient2 AS DOUBLE)) THEN CAST(ingredient2 AS DOUBLE) END) AS r132,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL) AS n133,
  corr(CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) AS r133,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n134,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(ingredient3 AS DOUBLE)) THEN CAST(ingredient3 AS DOUBLE) END) AS r134,
  count(*) FILTER (WHERE (CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) IS NOT NULL AND (CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END) IS NOT NULL) AS n135,
  corr(CASE WHEN NOT isnan(CAST(quality_score AS DOUBLE)) THEN CAST(quality_score AS DOUBLE) END, CASE WHEN NOT isnan(CAST(brewhouse_efficiency AS DOUBLE)) THEN CAST(brewhouse_efficiency AS DOUBLE) END) AS r135 FROM enriched)
SELECT 'fermentation_time' AS x, 'temperature' AS y, CAST(n0 AS BIGINT) AS n, CASE WHEN n0 >= 2 AND NOT isnan(r0) THEN greatest(-1.0, least(1.0, r0)) END AS r FROM agg
UNION ALL SELECT 'temperature', 'fermentation_time', CAST(n0 AS BIGINT), CASE WHEN n0 >= 2 AND NOT isnan(r0) THEN greatest(-1.0, least(1.0, r0)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'ph_level' AS y, CAST(n1 AS BIGINT) AS n, CASE WHEN n1 >= 2 AND NOT isnan(r1) THEN greatest(-1.0, least(1.0, r1)) END AS r FROM agg
UNION ALL SELECT 'ph_level', 'fermentation_time', CAST(n1 AS BIGINT), CASE WHEN n1 >= 2 AND NOT isnan(r1) THEN greatest(-1.0, least(1.0, r1)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'gravity' AS y, CAST(n2 AS BIGINT) AS n, CASE WHEN n2 >= 2 AND NOT isnan(r2) THEN greatest(-1.0, least(1.0, r2)) END AS r FROM agg
UNION ALL SELECT 'gravity', 'fermentation_time', CAST(n2 AS BIGINT), CASE WHEN n2 >= 2 AND NOT isnan(r2) THEN greatest(-1.0, least(1.0, r2)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'brew_ratio' AS y, CAST(n3 AS BIGINT) AS n, CASE WHEN n3 >= 2 AND NOT isnan(r3) THEN greatest(-1.0, least(1.0, r3)) END AS r FROM agg
UNION ALL SELECT 'brew_ratio', 'fermentation_time', CAST(n3 AS BIGINT), CASE WHEN n3 >= 2 AND NOT isnan(r3) THEN greatest(-1.0, least(1.0, r3)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'sales_efficiency' AS y, CAST(n4 AS BIGINT) AS n, CASE WHEN n4 >= 2 AND NOT isnan(r4) THEN greatest(-1.0, least(1.0, r4)) END AS r FROM agg
UNION ALL SELECT 'sales_efficiency', 'fermentation_time', CAST(n4 AS BIGINT), CASE WHEN n4 >= 2 AND NOT isnan(r4) THEN greatest(-1.0, least(1.0, r4)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'alcohol_content' AS y, CAST(n5 AS BIGINT) AS n, CASE WHEN n5 >= 2 AND NOT isnan(r5) THEN greatest(-1.0, least(1.0, r5)) END AS r FROM agg
UNION ALL SELECT 'alcohol_content', 'fermentation_time', CAST(n5 AS BIGINT), CASE WHEN n5 >= 2 AND NOT isnan(r5) THEN greatest(-1.0, least(1.0, r5)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'bitterness' AS y, CAST(n6 AS BIGINT) AS n, CASE WHEN n6 >= 2 AND NOT isnan(r6) THEN greatest(-1.0, least(1.0, r6)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'fermentation_time', CAST(n6 AS BIGINT), CASE WHEN n6 >= 2 AND NOT isnan(r6) THEN greatest(-1.0, least(1.0, r6)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'color' AS y, CAST(n7 AS BIGINT) AS n, CASE WHEN n7 >= 2 AND NOT isnan(r7) THEN greatest(-1.0, least(1.0, r7)) END AS r FROM agg
UNION ALL SELECT 'color', 'fermentation_time', CAST(n7 AS BIGINT), CASE WHEN n7 >= 2 AND NOT isnan(r7) THEN greatest(-1.0, least(1.0, r7)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'volume_produced' AS y, CAST(n8 AS BIGINT) AS n, CASE WHEN n8 >= 2 AND NOT isnan(r8) THEN greatest(-1.0, least(1.0, r8)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'fermentation_time', CAST(n8 AS BIGINT), CASE WHEN n8 >= 2 AND NOT isnan(r8) THEN greatest(-1.0, least(1.0, r8)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'loss_during_brewing' AS y, CAST(n9 AS BIGINT) AS n, CASE WHEN n9 >= 2 AND NOT isnan(r9) THEN greatest(-1.0, least(1.0, r9)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'fermentation_time', CAST(n9 AS BIGINT), CASE WHEN n9 >= 2 AND NOT isnan(r9) THEN greatest(-1.0, least(1.0, r9)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'loss_during_fermentation' AS y, CAST(n10 AS BIGINT) AS n, CASE WHEN n10 >= 2 AND NOT isnan(r10) THEN greatest(-1.0, least(1.0, r10)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'fermentation_time', CAST(n10 AS BIGINT), CASE WHEN n10 >= 2 AND NOT isnan(r10) THEN greatest(-1.0, least(1.0, r10)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'loss_during_bottling_kegging' AS y, CAST(n11 AS BIGINT) AS n, CASE WHEN n11 >= 2 AND NOT isnan(r11) THEN greatest(-1.0, least(1.0, r11)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'fermentation_time', CAST(n11 AS BIGINT), CASE WHEN n11 >= 2 AND NOT isnan(r11) THEN greatest(-1.0, least(1.0, r11)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'ingredient2' AS y, CAST(n12 AS BIGINT) AS n, CASE WHEN n12 >= 2 AND NOT isnan(r12) THEN greatest(-1.0, least(1.0, r12)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'fermentation_time', CAST(n12 AS BIGINT), CASE WHEN n12 >= 2 AND NOT isnan(r12) THEN greatest(-1.0, least(1.0, r12)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'ingredient3' AS y, CAST(n13 AS BIGINT) AS n, CASE WHEN n13 >= 2 AND NOT isnan(r13) THEN greatest(-1.0, least(1.0, r13)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'fermentation_time', CAST(n13 AS BIGINT), CASE WHEN n13 >= 2 AND NOT isnan(r13) THEN greatest(-1.0, least(1.0, r13)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'brewhouse_efficiency' AS y, CAST(n14 AS BIGINT) AS n, CASE WHEN n14 >= 2 AND NOT isnan(r14) THEN greatest(-1.0, least(1.0, r14)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'fermentation_time', CAST(n14 AS BIGINT), CASE WHEN n14 >= 2 AND NOT isnan(r14) THEN greatest(-1.0, least(1.0, r14)) END FROM agg
UNION ALL SELECT 'fermentation_time' AS x, 'quality_score' AS y, CAST(n15 AS BIGINT) AS n, CASE WHEN n15 >= 2 AND NOT isnan(r15) THEN greatest(-1.0, least(1.0, r15)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'fermentation_time', CAST(n15 AS BIGINT), CASE WHEN n15 >= 2 AND NOT isnan(r15) THEN greatest(-1.0, least(1.0, r15)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'ph_level' AS y, CAST(n16 AS BIGINT) AS n, CASE WHEN n16 >= 2 AND NOT isnan(r16) THEN greatest(-1.0, least(1.0, r16)) END AS r FROM agg
UNION ALL SELECT 'ph_level', 'temperature', CAST(n16 AS BIGINT), CASE WHEN n16 >= 2 AND NOT isnan(r16) THEN greatest(-1.0, least(1.0, r16)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'gravity' AS y, CAST(n17 AS BIGINT) AS n, CASE WHEN n17 >= 2 AND NOT isnan(r17) THEN greatest(-1.0, least(1.0, r17)) END AS r FROM agg
UNION ALL SELECT 'gravity', 'temperature', CAST(n17 AS BIGINT), CASE WHEN n17 >= 2 AND NOT isnan(r17) THEN greatest(-1.0, least(1.0, r17)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'brew_ratio' AS y, CAST(n18 AS BIGINT) AS n, CASE WHEN n18 >= 2 AND NOT isnan(r18) THEN greatest(-1.0, least(1.0, r18)) END AS r FROM agg
UNION ALL SELECT 'brew_ratio', 'temperature', CAST(n18 AS BIGINT), CASE WHEN n18 >= 2 AND NOT isnan(r18) THEN greatest(-1.0, least(1.0, r18)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'sales_efficiency' AS y, CAST(n19 AS BIGINT) AS n, CASE WHEN n19 >= 2 AND NOT isnan(r19) THEN greatest(-1.0, least(1.0, r19)) END AS r FROM agg
UNION ALL SELECT 'sales_efficiency', 'temperature', CAST(n19 AS BIGINT), CASE WHEN n19 >= 2 AND NOT isnan(r19) THEN greatest(-1.0, least(1.0, r19)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'alcohol_content' AS y, CAST(n20 AS BIGINT) AS n, CASE WHEN n20 >= 2 AND NOT isnan(r20) THEN greatest(-1.0, least(1.0, r20)) END AS r FROM agg
UNION ALL SELECT 'alcohol_content', 'temperature', CAST(n20 AS BIGINT), CASE WHEN n20 >= 2 AND NOT isnan(r20) THEN greatest(-1.0, least(1.0, r20)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'bitterness' AS y, CAST(n21 AS BIGINT) AS n, CASE WHEN n21 >= 2 AND NOT isnan(r21) THEN greatest(-1.0, least(1.0, r21)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'temperature', CAST(n21 AS BIGINT), CASE WHEN n21 >= 2 AND NOT isnan(r21) THEN greatest(-1.0, least(1.0, r21)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'color' AS y, CAST(n22 AS BIGINT) AS n, CASE WHEN n22 >= 2 AND NOT isnan(r22) THEN greatest(-1.0, least(1.0, r22)) END AS r FROM agg
UNION ALL SELECT 'color', 'temperature', CAST(n22 AS BIGINT), CASE WHEN n22 >= 2 AND NOT isnan(r22) THEN greatest(-1.0, least(1.0, r22)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'volume_produced' AS y, CAST(n23 AS BIGINT) AS n, CASE WHEN n23 >= 2 AND NOT isnan(r23) THEN greatest(-1.0, least(1.0, r23)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'temperature', CAST(n23 AS BIGINT), CASE WHEN n23 >= 2 AND NOT isnan(r23) THEN greatest(-1.0, least(1.0, r23)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'loss_during_brewing' AS y, CAST(n24 AS BIGINT) AS n, CASE WHEN n24 >= 2 AND NOT isnan(r24) THEN greatest(-1.0, least(1.0, r24)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'temperature', CAST(n24 AS BIGINT), CASE WHEN n24 >= 2 AND NOT isnan(r24) THEN greatest(-1.0, least(1.0, r24)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'loss_during_fermentation' AS y, CAST(n25 AS BIGINT) AS n, CASE WHEN n25 >= 2 AND NOT isnan(r25) THEN greatest(-1.0, least(1.0, r25)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'temperature', CAST(n25 AS BIGINT), CASE WHEN n25 >= 2 AND NOT isnan(r25) THEN greatest(-1.0, least(1.0, r25)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'loss_during_bottling_kegging' AS y, CAST(n26 AS BIGINT) AS n, CASE WHEN n26 >= 2 AND NOT isnan(r26) THEN greatest(-1.0, least(1.0, r26)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'temperature', CAST(n26 AS BIGINT), CASE WHEN n26 >= 2 AND NOT isnan(r26) THEN greatest(-1.0, least(1.0, r26)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'ingredient2' AS y, CAST(n27 AS BIGINT) AS n, CASE WHEN n27 >= 2 AND NOT isnan(r27) THEN greatest(-1.0, least(1.0, r27)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'temperature', CAST(n27 AS BIGINT), CASE WHEN n27 >= 2 AND NOT isnan(r27) THEN greatest(-1.0, least(1.0, r27)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'ingredient3' AS y, CAST(n28 AS BIGINT) AS n, CASE WHEN n28 >= 2 AND NOT isnan(r28) THEN greatest(-1.0, least(1.0, r28)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'temperature', CAST(n28 AS BIGINT), CASE WHEN n28 >= 2 AND NOT isnan(r28) THEN greatest(-1.0, least(1.0, r28)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'brewhouse_efficiency' AS y, CAST(n29 AS BIGINT) AS n, CASE WHEN n29 >= 2 AND NOT isnan(r29) THEN greatest(-1.0, least(1.0, r29)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'temperature', CAST(n29 AS BIGINT), CASE WHEN n29 >= 2 AND NOT isnan(r29) THEN greatest(-1.0, least(1.0, r29)) END FROM agg
UNION ALL SELECT 'temperature' AS x, 'quality_score' AS y, CAST(n30 AS BIGINT) AS n, CASE WHEN n30 >= 2 AND NOT isnan(r30) THEN greatest(-1.0, least(1.0, r30)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'temperature', CAST(n30 AS BIGINT), CASE WHEN n30 >= 2 AND NOT isnan(r30) THEN greatest(-1.0, least(1.0, r30)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'gravity' AS y, CAST(n31 AS BIGINT) AS n, CASE WHEN n31 >= 2 AND NOT isnan(r31) THEN greatest(-1.0, least(1.0, r31)) END AS r FROM agg
UNION ALL SELECT 'gravity', 'ph_level', CAST(n31 AS BIGINT), CASE WHEN n31 >= 2 AND NOT isnan(r31) THEN greatest(-1.0, least(1.0, r31)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'brew_ratio' AS y, CAST(n32 AS BIGINT) AS n, CASE WHEN n32 >= 2 AND NOT isnan(r32) THEN greatest(-1.0, least(1.0, r32)) END AS r FROM agg
UNION ALL SELECT 'brew_ratio', 'ph_level', CAST(n32 AS BIGINT), CASE WHEN n32 >= 2 AND NOT isnan(r32) THEN greatest(-1.0, least(1.0, r32)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'sales_efficiency' AS y, CAST(n33 AS BIGINT) AS n, CASE WHEN n33 >= 2 AND NOT isnan(r33) THEN greatest(-1.0, least(1.0, r33)) END AS r FROM agg
UNION ALL SELECT 'sales_efficiency', 'ph_level', CAST(n33 AS BIGINT), CASE WHEN n33 >= 2 AND NOT isnan(r33) THEN greatest(-1.0, least(1.0, r33)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'alcohol_content' AS y, CAST(n34 AS BIGINT) AS n, CASE WHEN n34 >= 2 AND NOT isnan(r34) THEN greatest(-1.0, least(1.0, r34)) END AS r FROM agg
UNION ALL SELECT 'alcohol_content', 'ph_level', CAST(n34 AS BIGINT), CASE WHEN n34 >= 2 AND NOT isnan(r34) THEN greatest(-1.0, least(1.0, r34)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'bitterness' AS y, CAST(n35 AS BIGINT) AS n, CASE WHEN n35 >= 2 AND NOT isnan(r35) THEN greatest(-1.0, least(1.0, r35)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'ph_level', CAST(n35 AS BIGINT), CASE WHEN n35 >= 2 AND NOT isnan(r35) THEN greatest(-1.0, least(1.0, r35)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'color' AS y, CAST(n36 AS BIGINT) AS n, CASE WHEN n36 >= 2 AND NOT isnan(r36) THEN greatest(-1.0, least(1.0, r36)) END AS r FROM agg
UNION ALL SELECT 'color', 'ph_level', CAST(n36 AS BIGINT), CASE WHEN n36 >= 2 AND NOT isnan(r36) THEN greatest(-1.0, least(1.0, r36)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'volume_produced' AS y, CAST(n37 AS BIGINT) AS n, CASE WHEN n37 >= 2 AND NOT isnan(r37) THEN greatest(-1.0, least(1.0, r37)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'ph_level', CAST(n37 AS BIGINT), CASE WHEN n37 >= 2 AND NOT isnan(r37) THEN greatest(-1.0, least(1.0, r37)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'loss_during_brewing' AS y, CAST(n38 AS BIGINT) AS n, CASE WHEN n38 >= 2 AND NOT isnan(r38) THEN greatest(-1.0, least(1.0, r38)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'ph_level', CAST(n38 AS BIGINT), CASE WHEN n38 >= 2 AND NOT isnan(r38) THEN greatest(-1.0, least(1.0, r38)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'loss_during_fermentation' AS y, CAST(n39 AS BIGINT) AS n, CASE WHEN n39 >= 2 AND NOT isnan(r39) THEN greatest(-1.0, least(1.0, r39)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'ph_level', CAST(n39 AS BIGINT), CASE WHEN n39 >= 2 AND NOT isnan(r39) THEN greatest(-1.0, least(1.0, r39)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'loss_during_bottling_kegging' AS y, CAST(n40 AS BIGINT) AS n, CASE WHEN n40 >= 2 AND NOT isnan(r40) THEN greatest(-1.0, least(1.0, r40)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'ph_level', CAST(n40 AS BIGINT), CASE WHEN n40 >= 2 AND NOT isnan(r40) THEN greatest(-1.0, least(1.0, r40)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'ingredient2' AS y, CAST(n41 AS BIGINT) AS n, CASE WHEN n41 >= 2 AND NOT isnan(r41) THEN greatest(-1.0, least(1.0, r41)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'ph_level', CAST(n41 AS BIGINT), CASE WHEN n41 >= 2 AND NOT isnan(r41) THEN greatest(-1.0, least(1.0, r41)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'ingredient3' AS y, CAST(n42 AS BIGINT) AS n, CASE WHEN n42 >= 2 AND NOT isnan(r42) THEN greatest(-1.0, least(1.0, r42)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'ph_level', CAST(n42 AS BIGINT), CASE WHEN n42 >= 2 AND NOT isnan(r42) THEN greatest(-1.0, least(1.0, r42)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'brewhouse_efficiency' AS y, CAST(n43 AS BIGINT) AS n, CASE WHEN n43 >= 2 AND NOT isnan(r43) THEN greatest(-1.0, least(1.0, r43)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'ph_level', CAST(n43 AS BIGINT), CASE WHEN n43 >= 2 AND NOT isnan(r43) THEN greatest(-1.0, least(1.0, r43)) END FROM agg
UNION ALL SELECT 'ph_level' AS x, 'quality_score' AS y, CAST(n44 AS BIGINT) AS n, CASE WHEN n44 >= 2 AND NOT isnan(r44) THEN greatest(-1.0, least(1.0, r44)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'ph_level', CAST(n44 AS BIGINT), CASE WHEN n44 >= 2 AND NOT isnan(r44) THEN greatest(-1.0, least(1.0, r44)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'brew_ratio' AS y, CAST(n45 AS BIGINT) AS n, CASE WHEN n45 >= 2 AND NOT isnan(r45) THEN greatest(-1.0, least(1.0, r45)) END AS r FROM agg
UNION ALL SELECT 'brew_ratio', 'gravity', CAST(n45 AS BIGINT), CASE WHEN n45 >= 2 AND NOT isnan(r45) THEN greatest(-1.0, least(1.0, r45)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'sales_efficiency' AS y, CAST(n46 AS BIGINT) AS n, CASE WHEN n46 >= 2 AND NOT isnan(r46) THEN greatest(-1.0, least(1.0, r46)) END AS r FROM agg
UNION ALL SELECT 'sales_efficiency', 'gravity', CAST(n46 AS BIGINT), CASE WHEN n46 >= 2 AND NOT isnan(r46) THEN greatest(-1.0, least(1.0, r46)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'alcohol_content' AS y, CAST(n47 AS BIGINT) AS n, CASE WHEN n47 >= 2 AND NOT isnan(r47) THEN greatest(-1.0, least(1.0, r47)) END AS r FROM agg
UNION ALL SELECT 'alcohol_content', 'gravity', CAST(n47 AS BIGINT), CASE WHEN n47 >= 2 AND NOT isnan(r47) THEN greatest(-1.0, least(1.0, r47)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'bitterness' AS y, CAST(n48 AS BIGINT) AS n, CASE WHEN n48 >= 2 AND NOT isnan(r48) THEN greatest(-1.0, least(1.0, r48)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'gravity', CAST(n48 AS BIGINT), CASE WHEN n48 >= 2 AND NOT isnan(r48) THEN greatest(-1.0, least(1.0, r48)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'color' AS y, CAST(n49 AS BIGINT) AS n, CASE WHEN n49 >= 2 AND NOT isnan(r49) THEN greatest(-1.0, least(1.0, r49)) END AS r FROM agg
UNION ALL SELECT 'color', 'gravity', CAST(n49 AS BIGINT), CASE WHEN n49 >= 2 AND NOT isnan(r49) THEN greatest(-1.0, least(1.0, r49)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'volume_produced' AS y, CAST(n50 AS BIGINT) AS n, CASE WHEN n50 >= 2 AND NOT isnan(r50) THEN greatest(-1.0, least(1.0, r50)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'gravity', CAST(n50 AS BIGINT), CASE WHEN n50 >= 2 AND NOT isnan(r50) THEN greatest(-1.0, least(1.0, r50)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'loss_during_brewing' AS y, CAST(n51 AS BIGINT) AS n, CASE WHEN n51 >= 2 AND NOT isnan(r51) THEN greatest(-1.0, least(1.0, r51)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'gravity', CAST(n51 AS BIGINT), CASE WHEN n51 >= 2 AND NOT isnan(r51) THEN greatest(-1.0, least(1.0, r51)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'loss_during_fermentation' AS y, CAST(n52 AS BIGINT) AS n, CASE WHEN n52 >= 2 AND NOT isnan(r52) THEN greatest(-1.0, least(1.0, r52)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'gravity', CAST(n52 AS BIGINT), CASE WHEN n52 >= 2 AND NOT isnan(r52) THEN greatest(-1.0, least(1.0, r52)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'loss_during_bottling_kegging' AS y, CAST(n53 AS BIGINT) AS n, CASE WHEN n53 >= 2 AND NOT isnan(r53) THEN greatest(-1.0, least(1.0, r53)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'gravity', CAST(n53 AS BIGINT), CASE WHEN n53 >= 2 AND NOT isnan(r53) THEN greatest(-1.0, least(1.0, r53)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'ingredient2' AS y, CAST(n54 AS BIGINT) AS n, CASE WHEN n54 >= 2 AND NOT isnan(r54) THEN greatest(-1.0, least(1.0, r54)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'gravity', CAST(n54 AS BIGINT), CASE WHEN n54 >= 2 AND NOT isnan(r54) THEN greatest(-1.0, least(1.0, r54)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'ingredient3' AS y, CAST(n55 AS BIGINT) AS n, CASE WHEN n55 >= 2 AND NOT isnan(r55) THEN greatest(-1.0, least(1.0, r55)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'gravity', CAST(n55 AS BIGINT), CASE WHEN n55 >= 2 AND NOT isnan(r55) THEN greatest(-1.0, least(1.0, r55)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'brewhouse_efficiency' AS y, CAST(n56 AS BIGINT) AS n, CASE WHEN n56 >= 2 AND NOT isnan(r56) THEN greatest(-1.0, least(1.0, r56)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'gravity', CAST(n56 AS BIGINT), CASE WHEN n56 >= 2 AND NOT isnan(r56) THEN greatest(-1.0, least(1.0, r56)) END FROM agg
UNION ALL SELECT 'gravity' AS x, 'quality_score' AS y, CAST(n57 AS BIGINT) AS n, CASE WHEN n57 >= 2 AND NOT isnan(r57) THEN greatest(-1.0, least(1.0, r57)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'gravity', CAST(n57 AS BIGINT), CASE WHEN n57 >= 2 AND NOT isnan(r57) THEN greatest(-1.0, least(1.0, r57)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'sales_efficiency' AS y, CAST(n58 AS BIGINT) AS n, CASE WHEN n58 >= 2 AND NOT isnan(r58) THEN greatest(-1.0, least(1.0, r58)) END AS r FROM agg
UNION ALL SELECT 'sales_efficiency', 'brew_ratio', CAST(n58 AS BIGINT), CASE WHEN n58 >= 2 AND NOT isnan(r58) THEN greatest(-1.0, least(1.0, r58)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'alcohol_content' AS y, CAST(n59 AS BIGINT) AS n, CASE WHEN n59 >= 2 AND NOT isnan(r59) THEN greatest(-1.0, least(1.0, r59)) END AS r FROM agg
UNION ALL SELECT 'alcohol_content', 'brew_ratio', CAST(n59 AS BIGINT), CASE WHEN n59 >= 2 AND NOT isnan(r59) THEN greatest(-1.0, least(1.0, r59)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'bitterness' AS y, CAST(n60 AS BIGINT) AS n, CASE WHEN n60 >= 2 AND NOT isnan(r60) THEN greatest(-1.0, least(1.0, r60)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'brew_ratio', CAST(n60 AS BIGINT), CASE WHEN n60 >= 2 AND NOT isnan(r60) THEN greatest(-1.0, least(1.0, r60)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'color' AS y, CAST(n61 AS BIGINT) AS n, CASE WHEN n61 >= 2 AND NOT isnan(r61) THEN greatest(-1.0, least(1.0, r61)) END AS r FROM agg
UNION ALL SELECT 'color', 'brew_ratio', CAST(n61 AS BIGINT), CASE WHEN n61 >= 2 AND NOT isnan(r61) THEN greatest(-1.0, least(1.0, r61)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'volume_produced' AS y, CAST(n62 AS BIGINT) AS n, CASE WHEN n62 >= 2 AND NOT isnan(r62) THEN greatest(-1.0, least(1.0, r62)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'brew_ratio', CAST(n62 AS BIGINT), CASE WHEN n62 >= 2 AND NOT isnan(r62) THEN greatest(-1.0, least(1.0, r62)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'loss_during_brewing' AS y, CAST(n63 AS BIGINT) AS n, CASE WHEN n63 >= 2 AND NOT isnan(r63) THEN greatest(-1.0, least(1.0, r63)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'brew_ratio', CAST(n63 AS BIGINT), CASE WHEN n63 >= 2 AND NOT isnan(r63) THEN greatest(-1.0, least(1.0, r63)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'loss_during_fermentation' AS y, CAST(n64 AS BIGINT) AS n, CASE WHEN n64 >= 2 AND NOT isnan(r64) THEN greatest(-1.0, least(1.0, r64)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'brew_ratio', CAST(n64 AS BIGINT), CASE WHEN n64 >= 2 AND NOT isnan(r64) THEN greatest(-1.0, least(1.0, r64)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'loss_during_bottling_kegging' AS y, CAST(n65 AS BIGINT) AS n, CASE WHEN n65 >= 2 AND NOT isnan(r65) THEN greatest(-1.0, least(1.0, r65)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'brew_ratio', CAST(n65 AS BIGINT), CASE WHEN n65 >= 2 AND NOT isnan(r65) THEN greatest(-1.0, least(1.0, r65)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'ingredient2' AS y, CAST(n66 AS BIGINT) AS n, CASE WHEN n66 >= 2 AND NOT isnan(r66) THEN greatest(-1.0, least(1.0, r66)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'brew_ratio', CAST(n66 AS BIGINT), CASE WHEN n66 >= 2 AND NOT isnan(r66) THEN greatest(-1.0, least(1.0, r66)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'ingredient3' AS y, CAST(n67 AS BIGINT) AS n, CASE WHEN n67 >= 2 AND NOT isnan(r67) THEN greatest(-1.0, least(1.0, r67)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'brew_ratio', CAST(n67 AS BIGINT), CASE WHEN n67 >= 2 AND NOT isnan(r67) THEN greatest(-1.0, least(1.0, r67)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'brewhouse_efficiency' AS y, CAST(n68 AS BIGINT) AS n, CASE WHEN n68 >= 2 AND NOT isnan(r68) THEN greatest(-1.0, least(1.0, r68)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'brew_ratio', CAST(n68 AS BIGINT), CASE WHEN n68 >= 2 AND NOT isnan(r68) THEN greatest(-1.0, least(1.0, r68)) END FROM agg
UNION ALL SELECT 'brew_ratio' AS x, 'quality_score' AS y, CAST(n69 AS BIGINT) AS n, CASE WHEN n69 >= 2 AND NOT isnan(r69) THEN greatest(-1.0, least(1.0, r69)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'brew_ratio', CAST(n69 AS BIGINT), CASE WHEN n69 >= 2 AND NOT isnan(r69) THEN greatest(-1.0, least(1.0, r69)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'alcohol_content' AS y, CAST(n70 AS BIGINT) AS n, CASE WHEN n70 >= 2 AND NOT isnan(r70) THEN greatest(-1.0, least(1.0, r70)) END AS r FROM agg
UNION ALL SELECT 'alcohol_content', 'sales_efficiency', CAST(n70 AS BIGINT), CASE WHEN n70 >= 2 AND NOT isnan(r70) THEN greatest(-1.0, least(1.0, r70)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'bitterness' AS y, CAST(n71 AS BIGINT) AS n, CASE WHEN n71 >= 2 AND NOT isnan(r71) THEN greatest(-1.0, least(1.0, r71)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'sales_efficiency', CAST(n71 AS BIGINT), CASE WHEN n71 >= 2 AND NOT isnan(r71) THEN greatest(-1.0, least(1.0, r71)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'color' AS y, CAST(n72 AS BIGINT) AS n, CASE WHEN n72 >= 2 AND NOT isnan(r72) THEN greatest(-1.0, least(1.0, r72)) END AS r FROM agg
UNION ALL SELECT 'color', 'sales_efficiency', CAST(n72 AS BIGINT), CASE WHEN n72 >= 2 AND NOT isnan(r72) THEN greatest(-1.0, least(1.0, r72)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'volume_produced' AS y, CAST(n73 AS BIGINT) AS n, CASE WHEN n73 >= 2 AND NOT isnan(r73) THEN greatest(-1.0, least(1.0, r73)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'sales_efficiency', CAST(n73 AS BIGINT), CASE WHEN n73 >= 2 AND NOT isnan(r73) THEN greatest(-1.0, least(1.0, r73)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'loss_during_brewing' AS y, CAST(n74 AS BIGINT) AS n, CASE WHEN n74 >= 2 AND NOT isnan(r74) THEN greatest(-1.0, least(1.0, r74)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'sales_efficiency', CAST(n74 AS BIGINT), CASE WHEN n74 >= 2 AND NOT isnan(r74) THEN greatest(-1.0, least(1.0, r74)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'loss_during_fermentation' AS y, CAST(n75 AS BIGINT) AS n, CASE WHEN n75 >= 2 AND NOT isnan(r75) THEN greatest(-1.0, least(1.0, r75)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'sales_efficiency', CAST(n75 AS BIGINT), CASE WHEN n75 >= 2 AND NOT isnan(r75) THEN greatest(-1.0, least(1.0, r75)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'loss_during_bottling_kegging' AS y, CAST(n76 AS BIGINT) AS n, CASE WHEN n76 >= 2 AND NOT isnan(r76) THEN greatest(-1.0, least(1.0, r76)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'sales_efficiency', CAST(n76 AS BIGINT), CASE WHEN n76 >= 2 AND NOT isnan(r76) THEN greatest(-1.0, least(1.0, r76)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'ingredient2' AS y, CAST(n77 AS BIGINT) AS n, CASE WHEN n77 >= 2 AND NOT isnan(r77) THEN greatest(-1.0, least(1.0, r77)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'sales_efficiency', CAST(n77 AS BIGINT), CASE WHEN n77 >= 2 AND NOT isnan(r77) THEN greatest(-1.0, least(1.0, r77)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'ingredient3' AS y, CAST(n78 AS BIGINT) AS n, CASE WHEN n78 >= 2 AND NOT isnan(r78) THEN greatest(-1.0, least(1.0, r78)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'sales_efficiency', CAST(n78 AS BIGINT), CASE WHEN n78 >= 2 AND NOT isnan(r78) THEN greatest(-1.0, least(1.0, r78)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'brewhouse_efficiency' AS y, CAST(n79 AS BIGINT) AS n, CASE WHEN n79 >= 2 AND NOT isnan(r79) THEN greatest(-1.0, least(1.0, r79)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'sales_efficiency', CAST(n79 AS BIGINT), CASE WHEN n79 >= 2 AND NOT isnan(r79) THEN greatest(-1.0, least(1.0, r79)) END FROM agg
UNION ALL SELECT 'sales_efficiency' AS x, 'quality_score' AS y, CAST(n80 AS BIGINT) AS n, CASE WHEN n80 >= 2 AND NOT isnan(r80) THEN greatest(-1.0, least(1.0, r80)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'sales_efficiency', CAST(n80 AS BIGINT), CASE WHEN n80 >= 2 AND NOT isnan(r80) THEN greatest(-1.0, least(1.0, r80)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'bitterness' AS y, CAST(n81 AS BIGINT) AS n, CASE WHEN n81 >= 2 AND NOT isnan(r81) THEN greatest(-1.0, least(1.0, r81)) END AS r FROM agg
UNION ALL SELECT 'bitterness', 'alcohol_content', CAST(n81 AS BIGINT), CASE WHEN n81 >= 2 AND NOT isnan(r81) THEN greatest(-1.0, least(1.0, r81)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'color' AS y, CAST(n82 AS BIGINT) AS n, CASE WHEN n82 >= 2 AND NOT isnan(r82) THEN greatest(-1.0, least(1.0, r82)) END AS r FROM agg
UNION ALL SELECT 'color', 'alcohol_content', CAST(n82 AS BIGINT), CASE WHEN n82 >= 2 AND NOT isnan(r82) THEN greatest(-1.0, least(1.0, r82)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'volume_produced' AS y, CAST(n83 AS BIGINT) AS n, CASE WHEN n83 >= 2 AND NOT isnan(r83) THEN greatest(-1.0, least(1.0, r83)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'alcohol_content', CAST(n83 AS BIGINT), CASE WHEN n83 >= 2 AND NOT isnan(r83) THEN greatest(-1.0, least(1.0, r83)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'loss_during_brewing' AS y, CAST(n84 AS BIGINT) AS n, CASE WHEN n84 >= 2 AND NOT isnan(r84) THEN greatest(-1.0, least(1.0, r84)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'alcohol_content', CAST(n84 AS BIGINT), CASE WHEN n84 >= 2 AND NOT isnan(r84) THEN greatest(-1.0, least(1.0, r84)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'loss_during_fermentation' AS y, CAST(n85 AS BIGINT) AS n, CASE WHEN n85 >= 2 AND NOT isnan(r85) THEN greatest(-1.0, least(1.0, r85)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'alcohol_content', CAST(n85 AS BIGINT), CASE WHEN n85 >= 2 AND NOT isnan(r85) THEN greatest(-1.0, least(1.0, r85)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'loss_during_bottling_kegging' AS y, CAST(n86 AS BIGINT) AS n, CASE WHEN n86 >= 2 AND NOT isnan(r86) THEN greatest(-1.0, least(1.0, r86)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'alcohol_content', CAST(n86 AS BIGINT), CASE WHEN n86 >= 2 AND NOT isnan(r86) THEN greatest(-1.0, least(1.0, r86)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'ingredient2' AS y, CAST(n87 AS BIGINT) AS n, CASE WHEN n87 >= 2 AND NOT isnan(r87) THEN greatest(-1.0, least(1.0, r87)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'alcohol_content', CAST(n87 AS BIGINT), CASE WHEN n87 >= 2 AND NOT isnan(r87) THEN greatest(-1.0, least(1.0, r87)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'ingredient3' AS y, CAST(n88 AS BIGINT) AS n, CASE WHEN n88 >= 2 AND NOT isnan(r88) THEN greatest(-1.0, least(1.0, r88)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'alcohol_content', CAST(n88 AS BIGINT), CASE WHEN n88 >= 2 AND NOT isnan(r88) THEN greatest(-1.0, least(1.0, r88)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'brewhouse_efficiency' AS y, CAST(n89 AS BIGINT) AS n, CASE WHEN n89 >= 2 AND NOT isnan(r89) THEN greatest(-1.0, least(1.0, r89)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'alcohol_content', CAST(n89 AS BIGINT), CASE WHEN n89 >= 2 AND NOT isnan(r89) THEN greatest(-1.0, least(1.0, r89)) END FROM agg
UNION ALL SELECT 'alcohol_content' AS x, 'quality_score' AS y, CAST(n90 AS BIGINT) AS n, CASE WHEN n90 >= 2 AND NOT isnan(r90) THEN greatest(-1.0, least(1.0, r90)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'alcohol_content', CAST(n90 AS BIGINT), CASE WHEN n90 >= 2 AND NOT isnan(r90) THEN greatest(-1.0, least(1.0, r90)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'color' AS y, CAST(n91 AS BIGINT) AS n, CASE WHEN n91 >= 2 AND NOT isnan(r91) THEN greatest(-1.0, least(1.0, r91)) END AS r FROM agg
UNION ALL SELECT 'color', 'bitterness', CAST(n91 AS BIGINT), CASE WHEN n91 >= 2 AND NOT isnan(r91) THEN greatest(-1.0, least(1.0, r91)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'volume_produced' AS y, CAST(n92 AS BIGINT) AS n, CASE WHEN n92 >= 2 AND NOT isnan(r92) THEN greatest(-1.0, least(1.0, r92)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'bitterness', CAST(n92 AS BIGINT), CASE WHEN n92 >= 2 AND NOT isnan(r92) THEN greatest(-1.0, least(1.0, r92)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'loss_during_brewing' AS y, CAST(n93 AS BIGINT) AS n, CASE WHEN n93 >= 2 AND NOT isnan(r93) THEN greatest(-1.0, least(1.0, r93)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'bitterness', CAST(n93 AS BIGINT), CASE WHEN n93 >= 2 AND NOT isnan(r93) THEN greatest(-1.0, least(1.0, r93)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'loss_during_fermentation' AS y, CAST(n94 AS BIGINT) AS n, CASE WHEN n94 >= 2 AND NOT isnan(r94) THEN greatest(-1.0, least(1.0, r94)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'bitterness', CAST(n94 AS BIGINT), CASE WHEN n94 >= 2 AND NOT isnan(r94) THEN greatest(-1.0, least(1.0, r94)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'loss_during_bottling_kegging' AS y, CAST(n95 AS BIGINT) AS n, CASE WHEN n95 >= 2 AND NOT isnan(r95) THEN greatest(-1.0, least(1.0, r95)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'bitterness', CAST(n95 AS BIGINT), CASE WHEN n95 >= 2 AND NOT isnan(r95) THEN greatest(-1.0, least(1.0, r95)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'ingredient2' AS y, CAST(n96 AS BIGINT) AS n, CASE WHEN n96 >= 2 AND NOT isnan(r96) THEN greatest(-1.0, least(1.0, r96)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'bitterness', CAST(n96 AS BIGINT), CASE WHEN n96 >= 2 AND NOT isnan(r96) THEN greatest(-1.0, least(1.0, r96)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'ingredient3' AS y, CAST(n97 AS BIGINT) AS n, CASE WHEN n97 >= 2 AND NOT isnan(r97) THEN greatest(-1.0, least(1.0, r97)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'bitterness', CAST(n97 AS BIGINT), CASE WHEN n97 >= 2 AND NOT isnan(r97) THEN greatest(-1.0, least(1.0, r97)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'brewhouse_efficiency' AS y, CAST(n98 AS BIGINT) AS n, CASE WHEN n98 >= 2 AND NOT isnan(r98) THEN greatest(-1.0, least(1.0, r98)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'bitterness', CAST(n98 AS BIGINT), CASE WHEN n98 >= 2 AND NOT isnan(r98) THEN greatest(-1.0, least(1.0, r98)) END FROM agg
UNION ALL SELECT 'bitterness' AS x, 'quality_score' AS y, CAST(n99 AS BIGINT) AS n, CASE WHEN n99 >= 2 AND NOT isnan(r99) THEN greatest(-1.0, least(1.0, r99)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'bitterness', CAST(n99 AS BIGINT), CASE WHEN n99 >= 2 AND NOT isnan(r99) THEN greatest(-1.0, least(1.0, r99)) END FROM agg
UNION ALL SELECT 'color' AS x, 'volume_produced' AS y, CAST(n100 AS BIGINT) AS n, CASE WHEN n100 >= 2 AND NOT isnan(r100) THEN greatest(-1.0, least(1.0, r100)) END AS r FROM agg
UNION ALL SELECT 'volume_produced', 'color', CAST(n100 AS BIGINT), CASE WHEN n100 >= 2 AND NOT isnan(r100) THEN greatest(-1.0, least(1.0, r100)) END FROM agg
UNION ALL SELECT 'color' AS x, 'loss_during_brewing' AS y, CAST(n101 AS BIGINT) AS n, CASE WHEN n101 >= 2 AND NOT isnan(r101) THEN greatest(-1.0, least(1.0, r101)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'color', CAST(n101 AS BIGINT), CASE WHEN n101 >= 2 AND NOT isnan(r101) THEN greatest(-1.0, least(1.0, r101)) END FROM agg
UNION ALL SELECT 'color' AS x, 'loss_during_fermentation' AS y, CAST(n102 AS BIGINT) AS n, CASE WHEN n102 >= 2 AND NOT isnan(r102) THEN greatest(-1.0, least(1.0, r102)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'color', CAST(n102 AS BIGINT), CASE WHEN n102 >= 2 AND NOT isnan(r102) THEN greatest(-1.0, least(1.0, r102)) END FROM agg
UNION ALL SELECT 'color' AS x, 'loss_during_bottling_kegging' AS y, CAST(n103 AS BIGINT) AS n, CASE WHEN n103 >= 2 AND NOT isnan(r103) THEN greatest(-1.0, least(1.0, r103)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'color', CAST(n103 AS BIGINT), CASE WHEN n103 >= 2 AND NOT isnan(r103) THEN greatest(-1.0, least(1.0, r103)) END FROM agg
UNION ALL SELECT 'color' AS x, 'ingredient2' AS y, CAST(n104 AS BIGINT) AS n, CASE WHEN n104 >= 2 AND NOT isnan(r104) THEN greatest(-1.0, least(1.0, r104)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'color', CAST(n104 AS BIGINT), CASE WHEN n104 >= 2 AND NOT isnan(r104) THEN greatest(-1.0, least(1.0, r104)) END FROM agg
UNION ALL SELECT 'color' AS x, 'ingredient3' AS y, CAST(n105 AS BIGINT) AS n, CASE WHEN n105 >= 2 AND NOT isnan(r105) THEN greatest(-1.0, least(1.0, r105)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'color', CAST(n105 AS BIGINT), CASE WHEN n105 >= 2 AND NOT isnan(r105) THEN greatest(-1.0, least(1.0, r105)) END FROM agg
UNION ALL SELECT 'color' AS x, 'brewhouse_efficiency' AS y, CAST(n106 AS BIGINT) AS n, CASE WHEN n106 >= 2 AND NOT isnan(r106) THEN greatest(-1.0, least(1.0, r106)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'color', CAST(n106 AS BIGINT), CASE WHEN n106 >= 2 AND NOT isnan(r106) THEN greatest(-1.0, least(1.0, r106)) END FROM agg
UNION ALL SELECT 'color' AS x, 'quality_score' AS y, CAST(n107 AS BIGINT) AS n, CASE WHEN n107 >= 2 AND NOT isnan(r107) THEN greatest(-1.0, least(1.0, r107)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'color', CAST(n107 AS BIGINT), CASE WHEN n107 >= 2 AND NOT isnan(r107) THEN greatest(-1.0, least(1.0, r107)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'loss_during_brewing' AS y, CAST(n108 AS BIGINT) AS n, CASE WHEN n108 >= 2 AND NOT isnan(r108) THEN greatest(-1.0, least(1.0, r108)) END AS r FROM agg
UNION ALL SELECT 'loss_during_brewing', 'volume_produced', CAST(n108 AS BIGINT), CASE WHEN n108 >= 2 AND NOT isnan(r108) THEN greatest(-1.0, least(1.0, r108)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'loss_during_fermentation' AS y, CAST(n109 AS BIGINT) AS n, CASE WHEN n109 >= 2 AND NOT isnan(r109) THEN greatest(-1.0, least(1.0, r109)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'volume_produced', CAST(n109 AS BIGINT), CASE WHEN n109 >= 2 AND NOT isnan(r109) THEN greatest(-1.0, least(1.0, r109)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'loss_during_bottling_kegging' AS y, CAST(n110 AS BIGINT) AS n, CASE WHEN n110 >= 2 AND NOT isnan(r110) THEN greatest(-1.0, least(1.0, r110)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'volume_produced', CAST(n110 AS BIGINT), CASE WHEN n110 >= 2 AND NOT isnan(r110) THEN greatest(-1.0, least(1.0, r110)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'ingredient2' AS y, CAST(n111 AS BIGINT) AS n, CASE WHEN n111 >= 2 AND NOT isnan(r111) THEN greatest(-1.0, least(1.0, r111)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'volume_produced', CAST(n111 AS BIGINT), CASE WHEN n111 >= 2 AND NOT isnan(r111) THEN greatest(-1.0, least(1.0, r111)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'ingredient3' AS y, CAST(n112 AS BIGINT) AS n, CASE WHEN n112 >= 2 AND NOT isnan(r112) THEN greatest(-1.0, least(1.0, r112)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'volume_produced', CAST(n112 AS BIGINT), CASE WHEN n112 >= 2 AND NOT isnan(r112) THEN greatest(-1.0, least(1.0, r112)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'brewhouse_efficiency' AS y, CAST(n113 AS BIGINT) AS n, CASE WHEN n113 >= 2 AND NOT isnan(r113) THEN greatest(-1.0, least(1.0, r113)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'volume_produced', CAST(n113 AS BIGINT), CASE WHEN n113 >= 2 AND NOT isnan(r113) THEN greatest(-1.0, least(1.0, r113)) END FROM agg
UNION ALL SELECT 'volume_produced' AS x, 'quality_score' AS y, CAST(n114 AS BIGINT) AS n, CASE WHEN n114 >= 2 AND NOT isnan(r114) THEN greatest(-1.0, least(1.0, r114)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'volume_produced', CAST(n114 AS BIGINT), CASE WHEN n114 >= 2 AND NOT isnan(r114) THEN greatest(-1.0, least(1.0, r114)) END FROM agg
UNION ALL SELECT 'loss_during_brewing' AS x, 'loss_during_fermentation' AS y, CAST(n115 AS BIGINT) AS n, CASE WHEN n115 >= 2 AND NOT isnan(r115) THEN greatest(-1.0, least(1.0, r115)) END AS r FROM agg
UNION ALL SELECT 'loss_during_fermentation', 'loss_during_brewing', CAST(n115 AS BIGINT), CASE WHEN n115 >= 2 AND NOT isnan(r115) THEN greatest(-1.0, least(1.0, r115)) END FROM agg
UNION ALL SELECT 'loss_during_brewing' AS x, 'loss_during_bottling_kegging' AS y, CAST(n116 AS BIGINT) AS n, CASE WHEN n116 >= 2 AND NOT isnan(r116) THEN greatest(-1.0, least(1.0, r116)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'loss_during_brewing', CAST(n116 AS BIGINT), CASE WHEN n116 >= 2 AND NOT isnan(r116) THEN greatest(-1.0, least(1.0, r116)) END FROM agg
UNION ALL SELECT 'loss_during_brewing' AS x, 'ingredient2' AS y, CAST(n117 AS BIGINT) AS n, CASE WHEN n117 >= 2 AND NOT isnan(r117) THEN greatest(-1.0, least(1.0, r117)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'loss_during_brewing', CAST(n117 AS BIGINT), CASE WHEN n117 >= 2 AND NOT isnan(r117) THEN greatest(-1.0, least(1.0, r117)) END FROM agg
UNION ALL SELECT 'loss_during_brewing' AS x, 'ingredient3' AS y, CAST(n118 AS BIGINT) AS n, CASE WHEN n118 >= 2 AND NOT isnan(r118) THEN greatest(-1.0, least(1.0, r118)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'loss_during_brewing', CAST(n118 AS BIGINT), CASE WHEN n118 >= 2 AND NOT isnan(r118) THEN greatest(-1.0, least(1.0, r118)) END FROM agg
UNION ALL SELECT 'loss_during_brewing' AS x, 'brewhouse_efficiency' AS y, CAST(n119 AS BIGINT) AS n, CASE WHEN n119 >= 2 AND NOT isnan(r119) THEN greatest(-1.0, least(1.0, r119)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'loss_during_brewing', CAST(n119 AS BIGINT), CASE WHEN n119 >= 2 AND NOT isnan(r119) THEN greatest(-1.0, least(1.0, r119)) END FROM agg
UNION ALL SELECT 'loss_during_brewing' AS x, 'quality_score' AS y, CAST(n120 AS BIGINT) AS n, CASE WHEN n120 >= 2 AND NOT isnan(r120) THEN greatest(-1.0, least(1.0, r120)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'loss_during_brewing', CAST(n120 AS BIGINT), CASE WHEN n120 >= 2 AND NOT isnan(r120) THEN greatest(-1.0, least(1.0, r120)) END FROM agg
UNION ALL SELECT 'loss_during_fermentation' AS x, 'loss_during_bottling_kegging' AS y, CAST(n121 AS BIGINT) AS n, CASE WHEN n121 >= 2 AND NOT isnan(r121) THEN greatest(-1.0, least(1.0, r121)) END AS r FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging', 'loss_during_fermentation', CAST(n121 AS BIGINT), CASE WHEN n121 >= 2 AND NOT isnan(r121) THEN greatest(-1.0, least(1.0, r121)) END FROM agg
UNION ALL SELECT 'loss_during_fermentation' AS x, 'ingredient2' AS y, CAST(n122 AS BIGINT) AS n, CASE WHEN n122 >= 2 AND NOT isnan(r122) THEN greatest(-1.0, least(1.0, r122)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'loss_during_fermentation', CAST(n122 AS BIGINT), CASE WHEN n122 >= 2 AND NOT isnan(r122) THEN greatest(-1.0, least(1.0, r122)) END FROM agg
UNION ALL SELECT 'loss_during_fermentation' AS x, 'ingredient3' AS y, CAST(n123 AS BIGINT) AS n, CASE WHEN n123 >= 2 AND NOT isnan(r123) THEN greatest(-1.0, least(1.0, r123)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'loss_during_fermentation', CAST(n123 AS BIGINT), CASE WHEN n123 >= 2 AND NOT isnan(r123) THEN greatest(-1.0, least(1.0, r123)) END FROM agg
UNION ALL SELECT 'loss_during_fermentation' AS x, 'brewhouse_efficiency' AS y, CAST(n124 AS BIGINT) AS n, CASE WHEN n124 >= 2 AND NOT isnan(r124) THEN greatest(-1.0, least(1.0, r124)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'loss_during_fermentation', CAST(n124 AS BIGINT), CASE WHEN n124 >= 2 AND NOT isnan(r124) THEN greatest(-1.0, least(1.0, r124)) END FROM agg
UNION ALL SELECT 'loss_during_fermentation' AS x, 'quality_score' AS y, CAST(n125 AS BIGINT) AS n, CASE WHEN n125 >= 2 AND NOT isnan(r125) THEN greatest(-1.0, least(1.0, r125)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'loss_during_fermentation', CAST(n125 AS BIGINT), CASE WHEN n125 >= 2 AND NOT isnan(r125) THEN greatest(-1.0, least(1.0, r125)) END FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging' AS x, 'ingredient2' AS y, CAST(n126 AS BIGINT) AS n, CASE WHEN n126 >= 2 AND NOT isnan(r126) THEN greatest(-1.0, least(1.0, r126)) END AS r FROM agg
UNION ALL SELECT 'ingredient2', 'loss_during_bottling_kegging', CAST(n126 AS BIGINT), CASE WHEN n126 >= 2 AND NOT isnan(r126) THEN greatest(-1.0, least(1.0, r126)) END FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging' AS x, 'ingredient3' AS y, CAST(n127 AS BIGINT) AS n, CASE WHEN n127 >= 2 AND NOT isnan(r127) THEN greatest(-1.0, least(1.0, r127)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'loss_during_bottling_kegging', CAST(n127 AS BIGINT), CASE WHEN n127 >= 2 AND NOT isnan(r127) THEN greatest(-1.0, least(1.0, r127)) END FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging' AS x, 'brewhouse_efficiency' AS y, CAST(n128 AS BIGINT) AS n, CASE WHEN n128 >= 2 AND NOT isnan(r128) THEN greatest(-1.0, least(1.0, r128)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'loss_during_bottling_kegging', CAST(n128 AS BIGINT), CASE WHEN n128 >= 2 AND NOT isnan(r128) THEN greatest(-1.0, least(1.0, r128)) END FROM agg
UNION ALL SELECT 'loss_during_bottling_kegging' AS x, 'quality_score' AS y, CAST(n129 AS BIGINT) AS n, CASE WHEN n129 >= 2 AND NOT isnan(r129) THEN greatest(-1.0, least(1.0, r129)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'loss_during_bottling_kegging', CAST(n129 AS BIGINT), CASE WHEN n129 >= 2 AND NOT isnan(r129) THEN greatest(-1.0, least(1.0, r129)) END FROM agg
UNION ALL SELECT 'ingredient2' AS x, 'ingredient3' AS y, CAST(n130 AS BIGINT) AS n, CASE WHEN n130 >= 2 AND NOT isnan(r130) THEN greatest(-1.0, least(1.0, r130)) END AS r FROM agg
UNION ALL SELECT 'ingredient3', 'ingredient2', CAST(n130 AS BIGINT), CASE WHEN n130 >= 2 AND NOT isnan(r130) THEN greatest(-1.0, least(1.0, r130)) END FROM agg
UNION ALL SELECT 'ingredient2' AS x, 'brewhouse_efficiency' AS y, CAST(n131 AS BIGINT) AS n, CASE WHEN n131 >= 2 AND NOT isnan(r131) THEN greatest(-1.0, least(1.0, r131)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'ingredient2', CAST(n131 AS BIGINT), CASE WHEN n131 >= 2 AND NOT isnan(r131) THEN greatest(-1.0, least(1.0, r131)) END FROM agg
UNION ALL SELECT 'ingredient2' AS x, 'quality_score' AS y, CAST(n132 AS BIGINT) AS n, CASE WHEN n132 >= 2 AND NOT isnan(r132) THEN greatest(-1.0, least(1.0, r132)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'ingredient2', CAST(n132 AS BIGINT), CASE WHEN n132 >= 2 AND NOT isnan(r132) THEN greatest(-1.0, least(1.0, r132)) END FROM agg
UNION ALL SELECT 'ingredient3' AS x, 'brewhouse_efficiency' AS y, CAST(n133 AS BIGINT) AS n, CASE WHEN n133 >= 2 AND NOT isnan(r133) THEN greatest(-1.0, least(1.0, r133)) END AS r FROM agg
UNION ALL SELECT 'brewhouse_efficiency', 'ingredient3', CAST(n133 AS BIGINT), CASE WHEN n133 >= 2 AND NOT isnan(r133) THEN greatest(-1.0, least(1.0, r133)) END FROM agg
UNION ALL SELECT 'ingredient3' AS x, 'quality_score' AS y, CAST(n134 AS BIGINT) AS n, CASE WHEN n134 >= 2 AND NOT isnan(r134) THEN greatest(-1.0, least(1.0, r134)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'ingredient3', CAST(n134 AS BIGINT), CASE WHEN n134 >= 2 AND NOT isnan(r134) THEN greatest(-1.0, least(1.0, r134)) END FROM agg
UNION ALL SELECT 'brewhouse_efficiency' AS x, 'quality_score' AS y, CAST(n135 AS BIGINT) AS n, CASE WHEN n135 >= 2 AND NOT isnan(r135) THEN greatest(-1.0, least(1.0, r135)) END AS r FROM agg
UNION ALL SELECT 'quality_score', 'brewhouse_efficiency', CAST(n135 AS BIGINT), CASE WHEN n135 >= 2 AND NOT isnan(r135) THEN greatest(-1.0, least(1.0, r135)) END FROM agg
