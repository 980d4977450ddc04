-- Monthly sales, volume and rows per sales outlet over all raw records.
WITH raw_dated AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END AS brew_ts FROM brew_batches
),
raw_dated2 AS (
  SELECT *, CAST(brew_ts AS DATE) AS brew_day, CAST(date_trunc('month', brew_ts) AS DATE) AS brew_month FROM raw_dated
)
SELECT location, brew_month, sum(total_sales) AS total_sales, CAST(sum(volume_produced) AS BIGINT) AS total_volume,
  CAST(count(*) AS BIGINT) AS n_rows
FROM raw_dated2 GROUP BY location, brew_month
