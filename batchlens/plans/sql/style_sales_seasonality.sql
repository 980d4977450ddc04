-- Monthly sales of each beer style with their trend, season and season-adjusted amount.
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(brew_date, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(brew_date, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END AS brew_ts FROM brew_batches
),
dated2 AS (
  SELECT *, CAST(brew_ts AS DATE) AS brew_day, CAST(date_trunc('month', brew_ts) AS DATE) AS brew_month FROM dated
),
sales AS (
  SELECT beer_style, brew_month AS month, sum(total_sales) AS sales FROM dated2
  WHERE brew_month IS NOT NULL AND total_sales IS NOT NULL AND NOT isnan(total_sales) GROUP BY ALL
),
trends AS (
  SELECT s.beer_style, s.month, any_value(s.sales) AS sales,
    CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(date_diff('month', s.month, o.month)) = 6 THEN o.sales / 2 ELSE o.sales END) / 12 END AS trend
  FROM sales s JOIN sales o ON o.beer_style IS NOT DISTINCT FROM s.beer_style AND abs(date_diff('month', s.month, o.month)) <= 6
  GROUP BY s.beer_style, s.month
),
means AS (
  SELECT beer_style, month(month) AS part, avg(sales / NULLIF(trend, 0)) AS mean FROM trends GROUP BY ALL
),
levels AS (
  SELECT beer_style, CASE WHEN count(mean) = 12 THEN avg(mean) END AS level FROM means GROUP BY beer_style
),
seasons AS (
  SELECT m.beer_style, m.part, m.mean / NULLIF(l.level, 0) AS season
  FROM means m JOIN levels l ON l.beer_style IS NOT DISTINCT FROM m.beer_style
)
SELECT t.beer_style, t.month, t.sales, t.trend, s.season, t.sales / NULLIF(s.season, 0) AS adjusted_sales
FROM trends t JOIN seasons s ON s.beer_style IS NOT DISTINCT FROM t.beer_style AND s.part = month(t.month)
