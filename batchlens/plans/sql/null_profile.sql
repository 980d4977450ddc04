-- Missing, NaN and empty-text counts per column of the raw records.
SELECT 'batch_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE batch_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'brew_date' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE brew_date IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_replace(brew_date, '\s', '', 'g') = '') AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'beer_style' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE beer_style IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_replace(beer_style, '\s', '', 'g') = '') AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'sku' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE sku IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_replace(sku, '\s', '', 'g') = '') AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'location' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_replace(location, '\s', '', 'g') = '') AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'fermentation_time' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE fermentation_time IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'temperature' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE temperature IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(temperature)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'ph_level' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE ph_level IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(ph_level)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'gravity' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE gravity IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(gravity)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'alcohol_content' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE alcohol_content IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(alcohol_content)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'bitterness' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE bitterness IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'color' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'ingredient_ratio' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE ingredient_ratio IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE regexp_replace(ingredient_ratio, '\s', '', 'g') = '') AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'volume_produced' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE volume_produced IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'total_sales' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE total_sales IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(total_sales)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'quality_score' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE quality_score IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(quality_score)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'brewhouse_efficiency' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE brewhouse_efficiency IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(brewhouse_efficiency)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'loss_during_brewing' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loss_during_brewing IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(loss_during_brewing)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'loss_during_fermentation' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loss_during_fermentation IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(loss_during_fermentation)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
UNION ALL
SELECT 'loss_during_bottling_kegging' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE loss_during_bottling_kegging IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(loss_during_bottling_kegging)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_empty FROM brew_batches
