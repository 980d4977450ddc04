-- Complete records with one spelling per style, packaging and outlet, their brew month, and no copies.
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
beer_style_texts AS (
  SELECT beer_style AS stored, trim(regexp_replace(nfc_normalize(beer_style), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS tidy, count(*) AS n
  FROM complete GROUP BY ALL
),
beer_style_names AS (
  SELECT lower(tidy) AS key, tidy, row_number() OVER (PARTITION BY lower(tidy) ORDER BY sum(n) DESC, tidy) AS place
  FROM beer_style_texts GROUP BY tidy
),
beer_style_map AS (
  SELECT t.stored, n.tidy AS name FROM beer_style_texts t JOIN beer_style_names n ON n.key = lower(t.tidy) AND n.place = 1
),
sku_texts AS (
  SELECT sku AS stored, trim(regexp_replace(nfc_normalize(sku), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS tidy, count(*) AS n
  FROM complete GROUP BY ALL
),
sku_names AS (
  SELECT lower(tidy) AS key, tidy, row_number() OVER (PARTITION BY lower(tidy) ORDER BY sum(n) DESC, tidy) AS place
  FROM sku_texts GROUP BY tidy
),
sku_map AS (
  SELECT t.stored, n.tidy AS name FROM sku_texts t JOIN sku_names n ON n.key = lower(t.tidy) AND n.place = 1
),
location_texts AS (
  SELECT location AS stored, trim(regexp_replace(nfc_normalize(location), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS tidy, count(*) AS n
  FROM complete GROUP BY ALL
),
location_names AS (
  SELECT lower(tidy) AS key, tidy, row_number() OVER (PARTITION BY lower(tidy) ORDER BY sum(n) DESC, tidy) AS place
  FROM location_texts GROUP BY tidy
),
location_map AS (
  SELECT t.stored, n.tidy AS name FROM location_texts t JOIN location_names n ON n.key = lower(t.tidy) AND n.place = 1
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END AS brew_ts FROM complete
),
dated2 AS (
  SELECT *, CAST(brew_ts AS DATE) AS brew_day, CAST(date_trunc('month', brew_ts) AS DATE) AS brew_month FROM dated
)
SELECT DISTINCT d.batch_id, d.brew_date, a.name AS beer_style, b.name AS sku, c.name AS location, d.fermentation_time, d.temperature, d.ph_level, d.gravity, d.alcohol_content, d.bitterness, d.color, d.ingredient_ratio, d.volume_produced, d.total_sales, d.quality_score, d.brewhouse_efficiency, d.loss_during_brewing, d.loss_during_fermentation, d.loss_during_bottling_kegging, d.brew_month
FROM dated2 d JOIN beer_style_map a ON a.stored = d.beer_style JOIN sku_map b ON b.stored = d.sku
JOIN location_map c ON c.stored = d.location
