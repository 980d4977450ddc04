-- The narrowest type each export column's non-empty values fit, beside the declared type.
WITH first AS (
  SELECT file_name, min(arrived_at) AS first_at FROM landing_lines GROUP BY file_name
),
lines AS (
  SELECT l.file_name, l.line_no, l.line, l.arrived_at, regexp_replace(l.line, '\r$', '') AS _text
  FROM landing_lines l JOIN first f ON l.file_name = f.file_name AND l.arrived_at = f.first_at
  WHERE l.line_no <> 1
),
split AS (
  SELECT *, regexp_full_match(_text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS _ok,
    regexp_extract_all(',' || _text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS _f
  FROM lines
),
fields AS (
  SELECT file_name, line_no, line, arrived_at, _text, _ok, _f,
  CASE WHEN starts_with(_f[1], '"') THEN replace(_f[1][2:length(_f[1]) - 1], '""', '"') WHEN _f[1] = '' THEN NULL ELSE _f[1] END AS _v0,
  CASE WHEN starts_with(_f[2], '"') THEN replace(_f[2][2:length(_f[2]) - 1], '""', '"') WHEN _f[2] = '' THEN NULL ELSE _f[2] END AS _v1,
  CASE WHEN starts_with(_f[3], '"') THEN replace(_f[3][2:length(_f[3]) - 1], '""', '"') WHEN _f[3] = '' THEN NULL ELSE _f[3] END AS _v2,
  CASE WHEN starts_with(_f[4], '"') THEN replace(_f[4][2:length(_f[4]) - 1], '""', '"') WHEN _f[4] = '' THEN NULL ELSE _f[4] END AS _v3,
  CASE WHEN starts_with(_f[5], '"') THEN replace(_f[5][2:length(_f[5]) - 1], '""', '"') WHEN _f[5] = '' THEN NULL ELSE _f[5] END AS _v4,
  CASE WHEN starts_with(_f[6], '"') THEN replace(_f[6][2:length(_f[6]) - 1], '""', '"') WHEN _f[6] = '' THEN NULL ELSE _f[6] END AS _v5,
  CASE WHEN starts_with(_f[7], '"') THEN replace(_f[7][2:length(_f[7]) - 1], '""', '"') WHEN _f[7] = '' THEN NULL ELSE _f[7] END AS _v6,
  CASE WHEN starts_with(_f[8], '"') THEN replace(_f[8][2:length(_f[8]) - 1], '""', '"') WHEN _f[8] = '' THEN NULL ELSE _f[8] END AS _v7,
  CASE WHEN starts_with(_f[9], '"') THEN replace(_f[9][2:length(_f[9]) - 1], '""', '"') WHEN _f[9] = '' THEN NULL ELSE _f[9] END AS _v8,
  CASE WHEN starts_with(_f[10], '"') THEN replace(_f[10][2:length(_f[10]) - 1], '""', '"') WHEN _f[10] = '' THEN NULL ELSE _f[10] END AS _v9,
  CASE WHEN starts_with(_f[11], '"') THEN replace(_f[11][2:length(_f[11]) - 1], '""', '"') WHEN _f[11] = '' THEN NULL ELSE _f[11] END AS _v10,
  CASE WHEN starts_with(_f[12], '"') THEN replace(_f[12][2:length(_f[12]) - 1], '""', '"') WHEN _f[12] = '' THEN NULL ELSE _f[12] END AS _v11,
  CASE WHEN starts_with(_f[13], '"') THEN replace(_f[13][2:length(_f[13]) - 1], '""', '"') WHEN _f[13] = '' THEN NULL ELSE _f[13] END AS _v12,
  CASE WHEN starts_with(_f[14], '"') THEN replace(_f[14][2:length(_f[14]) - 1], '""', '"') WHEN _f[14] = '' THEN NULL ELSE _f[14] END AS _v13,
  CASE WHEN starts_with(_f[15], '"') THEN replace(_f[15][2:length(_f[15]) - 1], '""', '"') WHEN _f[15] = '' THEN NULL ELSE _f[15] END AS _v14,
  CASE WHEN starts_with(_f[16], '"') THEN replace(_f[16][2:length(_f[16]) - 1], '""', '"') WHEN _f[16] = '' THEN NULL ELSE _f[16] END AS _v15,
  CASE WHEN starts_with(_f[17], '"') THEN replace(_f[17][2:length(_f[17]) - 1], '""', '"') WHEN _f[17] = '' THEN NULL ELSE _f[17] END AS _v16,
  CASE WHEN starts_with(_f[18], '"') THEN replace(_f[18][2:length(_f[18]) - 1], '""', '"') WHEN _f[18] = '' THEN NULL ELSE _f[18] END AS _v17,
  CASE WHEN starts_with(_f[19], '"') THEN replace(_f[19][2:length(_f[19]) - 1], '""', '"') WHEN _f[19] = '' THEN NULL ELSE _f[19] END AS _v18,
  CASE WHEN starts_with(_f[20], '"') THEN replace(_f[20][2:length(_f[20]) - 1], '""', '"') WHEN _f[20] = '' THEN NULL ELSE _f[20] END AS _v19
  FROM split
),
parsed AS (
  SELECT file_name, line_no, line, arrived_at,
  CASE WHEN _text = '' THEN 'empty line' WHEN NOT _ok THEN 'malformed csv record' WHEN len(_f) <> 20 THEN 'expected 20 fields, found ' || CAST(len(_f) AS VARCHAR)
    WHEN NOT (_v0 IS NULL OR (regexp_full_match(_v0, '[+-]?[0-9]+') AND TRY_CAST(_v0 AS BIGINT) IS NOT NULL)) THEN 'invalid batch_id'
    WHEN NOT true THEN 'invalid brew_date'
    WHEN NOT true THEN 'invalid beer_style'
    WHEN NOT true THEN 'invalid sku'
    WHEN NOT true THEN 'invalid location'
    WHEN NOT (_v5 IS NULL OR (regexp_full_match(_v5, '[+-]?[0-9]+') AND TRY_CAST(_v5 AS INTEGER) IS NOT NULL)) THEN 'invalid fermentation_time'
    WHEN NOT (_v6 IS NULL OR regexp_full_match(_v6, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid temperature'
    WHEN NOT (_v7 IS NULL OR regexp_full_match(_v7, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid ph_level'
    WHEN NOT (_v8 IS NULL OR regexp_full_match(_v8, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid gravity'
    WHEN NOT (_v9 IS NULL OR regexp_full_match(_v9, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid alcohol_content'
    WHEN NOT (_v10 IS NULL OR (regexp_full_match(_v10, '[+-]?[0-9]+') AND TRY_CAST(_v10 AS INTEGER) IS NOT NULL)) THEN 'invalid bitterness'
    WHEN NOT (_v11 IS NULL OR (regexp_full_match(_v11, '[+-]?[0-9]+') AND TRY_CAST(_v11 AS INTEGER) IS NOT NULL)) THEN 'invalid color'
    WHEN NOT true THEN 'invalid ingredient_ratio'
    WHEN NOT (_v13 IS NULL OR (regexp_full_match(_v13, '[+-]?[0-9]+') AND TRY_CAST(_v13 AS INTEGER) IS NOT NULL)) THEN 'invalid volume_produced'
    WHEN NOT (_v14 IS NULL OR regexp_full_match(_v14, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid total_sales'
    WHEN NOT (_v15 IS NULL OR regexp_full_match(_v15, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid quality_score'
    WHEN NOT (_v16 IS NULL OR regexp_full_match(_v16, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid brewhouse_efficiency'
    WHEN NOT (_v17 IS NULL OR regexp_full_match(_v17, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid loss_during_brewing'
    WHEN NOT (_v18 IS NULL OR regexp_full_match(_v18, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid loss_during_fermentation'
    WHEN NOT (_v19 IS NULL OR regexp_full_match(_v19, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) THEN 'invalid loss_during_bottling_kegging' END AS reject_reason,
  TRY_CAST(_v0 AS BIGINT) AS batch_id,
  _v1 AS brew_date,
  _v2 AS beer_style,
  _v3 AS sku,
  _v4 AS location,
  TRY_CAST(_v5 AS INTEGER) AS fermentation_time,
  TRY_CAST(_v6 AS DOUBLE) AS temperature,
  TRY_CAST(_v7 AS DOUBLE) AS ph_level,
  TRY_CAST(_v8 AS DOUBLE) AS gravity,
  TRY_CAST(_v9 AS DOUBLE) AS alcohol_content,
  TRY_CAST(_v10 AS INTEGER) AS bitterness,
  TRY_CAST(_v11 AS INTEGER) AS color,
  _v12 AS ingredient_ratio,
  TRY_CAST(_v13 AS INTEGER) AS volume_produced,
  TRY_CAST(_v14 AS DOUBLE) AS total_sales,
  TRY_CAST(_v15 AS DOUBLE) AS quality_score,
  TRY_CAST(_v16 AS DOUBLE) AS brewhouse_efficiency,
  TRY_CAST(_v17 AS DOUBLE) AS loss_during_brewing,
  TRY_CAST(_v18 AS DOUBLE) AS loss_during_fermentation,
  TRY_CAST(_v19 AS DOUBLE) AS loss_during_bottling_kegging
  FROM fields
),
w AS (SELECT * FROM fields WHERE _ok AND len(_f) = 20),
a AS (SELECT count(*) FILTER (WHERE (_v0 IS NOT NULL AND _v0 <> '')) AS n0,
  count(*) FILTER (WHERE (_v0 IS NOT NULL AND _v0 <> '') AND NOT (regexp_full_match(_v0, '[+-]?[0-9]+') AND TRY_CAST(_v0 AS INTEGER) IS NOT NULL)) AS i0,
  count(*) FILTER (WHERE (_v0 IS NOT NULL AND _v0 <> '') AND NOT (regexp_full_match(_v0, '[+-]?[0-9]+') AND TRY_CAST(_v0 AS BIGINT) IS NOT NULL)) AS l0,
  count(*) FILTER (WHERE (_v0 IS NOT NULL AND _v0 <> '') AND NOT regexp_full_match(_v0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d0,
  count(*) FILTER (WHERE (_v0 IS NOT NULL AND _v0 <> '') AND NOT (regexp_full_match(_v0, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v0, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v0, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v0, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v0, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v0, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v0, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v0, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v0, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t0,
  count(*) FILTER (WHERE (_v1 IS NOT NULL AND _v1 <> '')) AS n1,
  count(*) FILTER (WHERE (_v1 IS NOT NULL AND _v1 <> '') AND NOT (regexp_full_match(_v1, '[+-]?[0-9]+') AND TRY_CAST(_v1 AS INTEGER) IS NOT NULL)) AS i1,
  count(*) FILTER (WHERE (_v1 IS NOT NULL AND _v1 <> '') AND NOT (regexp_full_match(_v1, '[+-]?[0-9]+') AND TRY_CAST(_v1 AS BIGINT) IS NOT NULL)) AS l1,
  count(*) FILTER (WHERE (_v1 IS NOT NULL AND _v1 <> '') AND NOT regexp_full_match(_v1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d1,
  count(*) FILTER (WHERE (_v1 IS NOT NULL AND _v1 <> '') AND NOT (regexp_full_match(_v1, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v1, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v1, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v1, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v1, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v1, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v1, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v1, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v1, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t1,
  count(*) FILTER (WHERE (_v2 IS NOT NULL AND _v2 <> '')) AS n2,
  count(*) FILTER (WHERE (_v2 IS NOT NULL AND _v2 <> '') AND NOT (regexp_full_match(_v2, '[+-]?[0-9]+') AND TRY_CAST(_v2 AS INTEGER) IS NOT NULL)) AS i2,
  count(*) FILTER (WHERE (_v2 IS NOT NULL AND _v2 <> '') AND NOT (regexp_full_match(_v2, '[+-]?[0-9]+') AND TRY_CAST(_v2 AS BIGINT) IS NOT NULL)) AS l2,
  count(*) FILTER (WHERE (_v2 IS NOT NULL AND _v2 <> '') AND NOT regexp_full_match(_v2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d2,
  count(*) FILTER (WHERE (_v2 IS NOT NULL AND _v2 <> '') AND NOT (regexp_full_match(_v2, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v2, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v2, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v2, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v2, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v2, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v2, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v2, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v2, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t2,
  count(*) FILTER (WHERE (_v3 IS NOT NULL AND _v3 <> '')) AS n3,
  count(*) FILTER (WHERE (_v3 IS NOT NULL AND _v3 <> '') AND NOT (regexp_full_match(_v3, '[+-]?[0-9]+') AND TRY_CAST(_v3 AS INTEGER) IS NOT NULL)) AS i3,
  count(*) FILTER (WHERE (_v3 IS NOT NULL AND _v3 <> '') AND NOT (regexp_full_match(_v3, '[+-]?[0-9]+') AND TRY_CAST(_v3 AS BIGINT) IS NOT NULL)) AS l3,
  count(*) FILTER (WHERE (_v3 IS NOT NULL AND _v3 <> '') AND NOT regexp_full_match(_v3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d3,
  count(*) FILTER (WHERE (_v3 IS NOT NULL AND _v3 <> '') AND NOT (regexp_full_match(_v3, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v3, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v3, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v3, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v3, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v3, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v3, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v3, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v3, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t3,
  count(*) FILTER (WHERE (_v4 IS NOT NULL AND _v4 <> '')) AS n4,
  count(*) FILTER (WHERE (_v4 IS NOT NULL AND _v4 <> '') AND NOT (regexp_full_match(_v4, '[+-]?[0-9]+') AND TRY_CAST(_v4 AS INTEGER) IS NOT NULL)) AS i4,
  count(*) FILTER (WHERE (_v4 IS NOT NULL AND _v4 <> '') AND NOT (regexp_full_match(_v4, '[+-]?[0-9]+') AND TRY_CAST(_v4 AS BIGINT) IS NOT NULL)) AS l4,
  count(*) FILTER (WHERE (_v4 IS NOT NULL AND _v4 <> '') AND NOT regexp_full_match(_v4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d4,
  count(*) FILTER (WHERE (_v4 IS NOT NULL AND _v4 <> '') AND NOT (regexp_full_match(_v4, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v4, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v4, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v4, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v4, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v4, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v4, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v4, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v4, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t4,
  count(*) FILTER (WHERE (_v5 IS NOT NULL AND _v5 <> '')) AS n5,
  count(*) FILTER (WHERE (_v5 IS NOT NULL AND _v5 <> '') AND NOT (regexp_full_match(_v5, '[+-]?[0-9]+') AND TRY_CAST(_v5 AS INTEGER) IS NOT NULL)) AS i5,
  count(*) FILTER (WHERE (_v5 IS NOT NULL AND _v5 <> '') AND NOT (regexp_full_match(_v5, '[+-]?[0-9]+') AND TRY_CAST(_v5 AS BIGINT) IS NOT NULL)) AS l5,
  count(*) FILTER (WHERE (_v5 IS NOT NULL AND _v5 <> '') AND NOT regexp_full_match(_v5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d5,
  count(*) FILTER (WHERE (_v5 IS NOT NULL AND _v5 <> '') AND NOT (regexp_full_match(_v5, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v5, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v5, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v5, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v5, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v5, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v5, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v5, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v5, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t5,
  count(*) FILTER (WHERE (_v6 IS NOT NULL AND _v6 <> '')) AS n6,
  count(*) FILTER (WHERE (_v6 IS NOT NULL AND _v6 <> '') AND NOT (regexp_full_match(_v6, '[+-]?[0-9]+') AND TRY_CAST(_v6 AS INTEGER) IS NOT NULL)) AS i6,
  count(*) FILTER (WHERE (_v6 IS NOT NULL AND _v6 <> '') AND NOT (regexp_full_match(_v6, '[+-]?[0-9]+') AND TRY_CAST(_v6 AS BIGINT) IS NOT NULL)) AS l6,
  count(*) FILTER (WHERE (_v6 IS NOT NULL AND _v6 <> '') AND NOT regexp_full_match(_v6, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d6,
  count(*) FILTER (WHERE (_v6 IS NOT NULL AND _v6 <> '') AND NOT (regexp_full_match(_v6, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v6, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v6, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v6, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v6, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v6, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v6, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v6, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v6, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t6,
  count(*) FILTER (WHERE (_v7 IS NOT NULL AND _v7 <> '')) AS n7,
  count(*) FILTER (WHERE (_v7 IS NOT NULL AND _v7 <> '') AND NOT (regexp_full_match(_v7, '[+-]?[0-9]+') AND TRY_CAST(_v7 AS INTEGER) IS NOT NULL)) AS i7,
  count(*) FILTER (WHERE (_v7 IS NOT NULL AND _v7 <> '') AND NOT (regexp_full_match(_v7, '[+-]?[0-9]+') AND TRY_CAST(_v7 AS BIGINT) IS NOT NULL)) AS l7,
  count(*) FILTER (WHERE (_v7 IS NOT NULL AND _v7 <> '') AND NOT regexp_full_match(_v7, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d7,
  count(*) FILTER (WHERE (_v7 IS NOT NULL AND _v7 <> '') AND NOT (regexp_full_match(_v7, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v7, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v7, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v7, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v7, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v7, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v7, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v7, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v7, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t7,
  count(*) FILTER (WHERE (_v8 IS NOT NULL AND _v8 <> '')) AS n8,
  count(*) FILTER (WHERE (_v8 IS NOT NULL AND _v8 <> '') AND NOT (regexp_full_match(_v8, '[+-]?[0-9]+') AND TRY_CAST(_v8 AS INTEGER) IS NOT NULL)) AS i8,
  count(*) FILTER (WHERE (_v8 IS NOT NULL AND _v8 <> '') AND NOT (regexp_full_match(_v8, '[+-]?[0-9]+') AND TRY_CAST(_v8 AS BIGINT) IS NOT NULL)) AS l8,
  count(*) FILTER (WHERE (_v8 IS NOT NULL AND _v8 <> '') AND NOT regexp_full_match(_v8, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d8,
  count(*) FILTER (WHERE (_v8 IS NOT NULL AND _v8 <> '') AND NOT (regexp_full_match(_v8, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v8, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v8, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v8, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v8, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v8, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v8, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v8, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v8, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t8,
  count(*) FILTER (WHERE (_v9 IS NOT NULL AND _v9 <> '')) AS n9,
  count(*) FILTER (WHERE (_v9 IS NOT NULL AND _v9 <> '') AND NOT (regexp_full_match(_v9, '[+-]?[0-9]+') AND TRY_CAST(_v9 AS INTEGER) IS NOT NULL)) AS i9,
  count(*) FILTER (WHERE (_v9 IS NOT NULL AND _v9 <> '') AND NOT (regexp_full_match(_v9, '[+-]?[0-9]+') AND TRY_CAST(_v9 AS BIGINT) IS NOT NULL)) AS l9,
  count(*) FILTER (WHERE (_v9 IS NOT NULL AND _v9 <> '') AND NOT regexp_full_match(_v9, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d9,
  count(*) FILTER (WHERE (_v9 IS NOT NULL AND _v9 <> '') AND NOT (regexp_full_match(_v9, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v9, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v9, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v9, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v9, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v9, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v9, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v9, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v9, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t9,
  count(*) FILTER (WHERE (_v10 IS NOT NULL AND _v10 <> '')) AS n10,
  count(*) FILTER (WHERE (_v10 IS NOT NULL AND _v10 <> '') AND NOT (regexp_full_match(_v10, '[+-]?[0-9]+') AND TRY_CAST(_v10 AS INTEGER) IS NOT NULL)) AS i10,
  count(*) FILTER (WHERE (_v10 IS NOT NULL AND _v10 <> '') AND NOT (regexp_full_match(_v10, '[+-]?[0-9]+') AND TRY_CAST(_v10 AS BIGINT) IS NOT NULL)) AS l10,
  count(*) FILTER (WHERE (_v10 IS NOT NULL AND _v10 <> '') AND NOT regexp_full_match(_v10, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d10,
  count(*) FILTER (WHERE (_v10 IS NOT NULL AND _v10 <> '') AND NOT (regexp_full_match(_v10, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v10, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v10, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v10, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v10, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v10, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v10, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v10, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v10, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t10,
  count(*) FILTER (WHERE (_v11 IS NOT NULL AND _v11 <> '')) AS n11,
  count(*) FILTER (WHERE (_v11 IS NOT NULL AND _v11 <> '') AND NOT (regexp_full_match(_v11, '[+-]?[0-9]+') AND TRY_CAST(_v11 AS INTEGER) IS NOT NULL)) AS i11,
  count(*) FILTER (WHERE (_v11 IS NOT NULL AND _v11 <> '') AND NOT (regexp_full_match(_v11, '[+-]?[0-9]+') AND TRY_CAST(_v11 AS BIGINT) IS NOT NULL)) AS l11,
  count(*) FILTER (WHERE (_v11 IS NOT NULL AND _v11 <> '') AND NOT regexp_full_match(_v11, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d11,
  count(*) FILTER (WHERE (_v11 IS NOT NULL AND _v11 <> '') AND NOT (regexp_full_match(_v11, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v11, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v11, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v11, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v11, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v11, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v11, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v11, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v11, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t11,
  count(*) FILTER (WHERE (_v12 IS NOT NULL AND _v12 <> '')) AS n12,
  count(*) FILTER (WHERE (_v12 IS NOT NULL AND _v12 <> '') AND NOT (regexp_full_match(_v12, '[+-]?[0-9]+') AND TRY_CAST(_v12 AS INTEGER) IS NOT NULL)) AS i12,
  count(*) FILTER (WHERE (_v12 IS NOT NULL AND _v12 <> '') AND NOT (regexp_full_match(_v12, '[+-]?[0-9]+') AND TRY_CAST(_v12 AS BIGINT) IS NOT NULL)) AS l12,
  count(*) FILTER (WHERE (_v12 IS NOT NULL AND _v12 <> '') AND NOT regexp_full_match(_v12, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d12,
  count(*) FILTER (WHERE (_v12 IS NOT NULL AND _v12 <> '') AND NOT (regexp_full_match(_v12, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v12, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v12, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v12, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v12, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v12, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v12, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v12, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v12, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t12,
  count(*) FILTER (WHERE (_v13 IS NOT NULL AND _v13 <> '')) AS n13,
  count(*) FILTER (WHERE (_v13 IS NOT NULL AND _v13 <> '') AND NOT (regexp_full_match(_v13, '[+-]?[0-9]+') AND TRY_CAST(_v13 AS INTEGER) IS NOT NULL)) AS i13,
  count(*) FILTER (WHERE (_v13 IS NOT NULL AND _v13 <> '') AND NOT (regexp_full_match(_v13, '[+-]?[0-9]+') AND TRY_CAST(_v13 AS BIGINT) IS NOT NULL)) AS l13,
  count(*) FILTER (WHERE (_v13 IS NOT NULL AND _v13 <> '') AND NOT regexp_full_match(_v13, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d13,
  count(*) FILTER (WHERE (_v13 IS NOT NULL AND _v13 <> '') AND NOT (regexp_full_match(_v13, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v13, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v13, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v13, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v13, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v13, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v13, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v13, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v13, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t13,
  count(*) FILTER (WHERE (_v14 IS NOT NULL AND _v14 <> '')) AS n14,
  count(*) FILTER (WHERE (_v14 IS NOT NULL AND _v14 <> '') AND NOT (regexp_full_match(_v14, '[+-]?[0-9]+') AND TRY_CAST(_v14 AS INTEGER) IS NOT NULL)) AS i14,
  count(*) FILTER (WHERE (_v14 IS NOT NULL AND _v14 <> '') AND NOT (regexp_full_match(_v14, '[+-]?[0-9]+') AND TRY_CAST(_v14 AS BIGINT) IS NOT NULL)) AS l14,
  count(*) FILTER (WHERE (_v14 IS NOT NULL AND _v14 <> '') AND NOT regexp_full_match(_v14, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d14,
  count(*) FILTER (WHERE (_v14 IS NOT NULL AND _v14 <> '') AND NOT (regexp_full_match(_v14, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v14, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v14, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v14, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v14, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v14, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v14, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v14, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v14, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t14,
  count(*) FILTER (WHERE (_v15 IS NOT NULL AND _v15 <> '')) AS n15,
  count(*) FILTER (WHERE (_v15 IS NOT NULL AND _v15 <> '') AND NOT (regexp_full_match(_v15, '[+-]?[0-9]+') AND TRY_CAST(_v15 AS INTEGER) IS NOT NULL)) AS i15,
  count(*) FILTER (WHERE (_v15 IS NOT NULL AND _v15 <> '') AND NOT (regexp_full_match(_v15, '[+-]?[0-9]+') AND TRY_CAST(_v15 AS BIGINT) IS NOT NULL)) AS l15,
  count(*) FILTER (WHERE (_v15 IS NOT NULL AND _v15 <> '') AND NOT regexp_full_match(_v15, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d15,
  count(*) FILTER (WHERE (_v15 IS NOT NULL AND _v15 <> '') AND NOT (regexp_full_match(_v15, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v15, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v15, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v15, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v15, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v15, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v15, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v15, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v15, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t15,
  count(*) FILTER (WHERE (_v16 IS NOT NULL AND _v16 <> '')) AS n16,
  count(*) FILTER (WHERE (_v16 IS NOT NULL AND _v16 <> '') AND NOT (regexp_full_match(_v16, '[+-]?[0-9]+') AND TRY_CAST(_v16 AS INTEGER) IS NOT NULL)) AS i16,
  count(*) FILTER (WHERE (_v16 IS NOT NULL AND _v16 <> '') AND NOT (regexp_full_match(_v16, '[+-]?[0-9]+') AND TRY_CAST(_v16 AS BIGINT) IS NOT NULL)) AS l16,
  count(*) FILTER (WHERE (_v16 IS NOT NULL AND _v16 <> '') AND NOT regexp_full_match(_v16, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d16,
  count(*) FILTER (WHERE (_v16 IS NOT NULL AND _v16 <> '') AND NOT (regexp_full_match(_v16, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v16, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v16, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v16, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v16, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v16, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v16, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v16, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v16, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t16,
  count(*) FILTER (WHERE (_v17 IS NOT NULL AND _v17 <> '')) AS n17,
  count(*) FILTER (WHERE (_v17 IS NOT NULL AND _v17 <> '') AND NOT (regexp_full_match(_v17, '[+-]?[0-9]+') AND TRY_CAST(_v17 AS INTEGER) IS NOT NULL)) AS i17,
  count(*) FILTER (WHERE (_v17 IS NOT NULL AND _v17 <> '') AND NOT (regexp_full_match(_v17, '[+-]?[0-9]+') AND TRY_CAST(_v17 AS BIGINT) IS NOT NULL)) AS l17,
  count(*) FILTER (WHERE (_v17 IS NOT NULL AND _v17 <> '') AND NOT regexp_full_match(_v17, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d17,
  count(*) FILTER (WHERE (_v17 IS NOT NULL AND _v17 <> '') AND NOT (regexp_full_match(_v17, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v17, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v17, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v17, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v17, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v17, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v17, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v17, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v17, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t17,
  count(*) FILTER (WHERE (_v18 IS NOT NULL AND _v18 <> '')) AS n18,
  count(*) FILTER (WHERE (_v18 IS NOT NULL AND _v18 <> '') AND NOT (regexp_full_match(_v18, '[+-]?[0-9]+') AND TRY_CAST(_v18 AS INTEGER) IS NOT NULL)) AS i18,
  count(*) FILTER (WHERE (_v18 IS NOT NULL AND _v18 <> '') AND NOT (regexp_full_match(_v18, '[+-]?[0-9]+') AND TRY_CAST(_v18 AS BIGINT) IS NOT NULL)) AS l18,
  count(*) FILTER (WHERE (_v18 IS NOT NULL AND _v18 <> '') AND NOT regexp_full_match(_v18, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d18,
  count(*) FILTER (WHERE (_v18 IS NOT NULL AND _v18 <> '') AND NOT (regexp_full_match(_v18, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v18, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v18, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v18, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v18, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v18, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v18, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v18, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v18, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t18,
  count(*) FILTER (WHERE (_v19 IS NOT NULL AND _v19 <> '')) AS n19,
  count(*) FILTER (WHERE (_v19 IS NOT NULL AND _v19 <> '') AND NOT (regexp_full_match(_v19, '[+-]?[0-9]+') AND TRY_CAST(_v19 AS INTEGER) IS NOT NULL)) AS i19,
  count(*) FILTER (WHERE (_v19 IS NOT NULL AND _v19 <> '') AND NOT (regexp_full_match(_v19, '[+-]?[0-9]+') AND TRY_CAST(_v19 AS BIGINT) IS NOT NULL)) AS l19,
  count(*) FILTER (WHERE (_v19 IS NOT NULL AND _v19 <> '') AND NOT regexp_full_match(_v19, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')) AS d19,
  count(*) FILTER (WHERE (_v19 IS NOT NULL AND _v19 <> '') AND NOT (regexp_full_match(_v19, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') AND (CASE WHEN regexp_full_match(regexp_replace(_v19, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      AND (length(regexp_replace(_v19, '^\s+|\s+$', '', 'g')) = 10 OR (CAST(substr(regexp_replace(_v19, '^\s+|\s+$', '', 'g'), 12, 2) AS INTEGER) < 24
        AND CAST(substr(regexp_replace(_v19, '^\s+|\s+$', '', 'g'), 15, 2) AS INTEGER) < 60 AND CAST(substr(regexp_replace(_v19, '^\s+|\s+$', '', 'g'), 18, 2) AS INTEGER) < 60))
    THEN try_strptime(substr(regexp_replace(_v19, '^\s+|\s+$', '', 'g'), 1, 10) || ' ' || CASE WHEN length(regexp_replace(_v19, '^\s+|\s+$', '', 'g')) = 10 THEN '00:00:00' ELSE substr(regexp_replace(_v19, '^\s+|\s+$', '', 'g'), 12, 8) END, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL)) AS t19 FROM w)
SELECT CAST(1 AS INTEGER) AS position, 'batch_id' AS "column",
  CASE WHEN n0 = 0 THEN 'STRING' WHEN i0 = 0 THEN 'INT' WHEN l0 = 0 THEN 'BIGINT' WHEN d0 = 0 THEN 'DOUBLE'
    WHEN t0 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'BIGINT' AS declared_type FROM a
UNION ALL SELECT CAST(2 AS INTEGER) AS position, 'brew_date' AS "column",
  CASE WHEN n1 = 0 THEN 'STRING' WHEN i1 = 0 THEN 'INT' WHEN l1 = 0 THEN 'BIGINT' WHEN d1 = 0 THEN 'DOUBLE'
    WHEN t1 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'STRING' AS declared_type FROM a
UNION ALL SELECT CAST(3 AS INTEGER) AS position, 'beer_style' AS "column",
  CASE WHEN n2 = 0 THEN 'STRING' WHEN i2 = 0 THEN 'INT' WHEN l2 = 0 THEN 'BIGINT' WHEN d2 = 0 THEN 'DOUBLE'
    WHEN t2 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'STRING' AS declared_type FROM a
UNION ALL SELECT CAST(4 AS INTEGER) AS position, 'sku' AS "column",
  CASE WHEN n3 = 0 THEN 'STRING' WHEN i3 = 0 THEN 'INT' WHEN l3 = 0 THEN 'BIGINT' WHEN d3 = 0 THEN 'DOUBLE'
    WHEN t3 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'STRING' AS declared_type FROM a
UNION ALL SELECT CAST(5 AS INTEGER) AS position, 'location' AS "column",
  CASE WHEN n4 = 0 THEN 'STRING' WHEN i4 = 0 THEN 'INT' WHEN l4 = 0 THEN 'BIGINT' WHEN d4 = 0 THEN 'DOUBLE'
    WHEN t4 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'STRING' AS declared_type FROM a
UNION ALL SELECT CAST(6 AS INTEGER) AS position, 'fermentation_time' AS "column",
  CASE WHEN n5 = 0 THEN 'STRING' WHEN i5 = 0 THEN 'INT' WHEN l5 = 0 THEN 'BIGINT' WHEN d5 = 0 THEN 'DOUBLE'
    WHEN t5 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'INT' AS declared_type FROM a
UNION ALL SELECT CAST(7 AS INTEGER) AS position, 'temperature' AS "column",
  CASE WHEN n6 = 0 THEN 'STRING' WHEN i6 = 0 THEN 'INT' WHEN l6 = 0 THEN 'BIGINT' WHEN d6 = 0 THEN 'DOUBLE'
    WHEN t6 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(8 AS INTEGER) AS position, 'ph_level' AS "column",
  CASE WHEN n7 = 0 THEN 'STRING' WHEN i7 = 0 THEN 'INT' WHEN l7 = 0 THEN 'BIGINT' WHEN d7 = 0 THEN 'DOUBLE'
    WHEN t7 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(9 AS INTEGER) AS position, 'gravity' AS "column",
  CASE WHEN n8 = 0 THEN 'STRING' WHEN i8 = 0 THEN 'INT' WHEN l8 = 0 THEN 'BIGINT' WHEN d8 = 0 THEN 'DOUBLE'
    WHEN t8 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(10 AS INTEGER) AS position, 'alcohol_content' AS "column",
  CASE WHEN n9 = 0 THEN 'STRING' WHEN i9 = 0 THEN 'INT' WHEN l9 = 0 THEN 'BIGINT' WHEN d9 = 0 THEN 'DOUBLE'
    WHEN t9 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(11 AS INTEGER) AS position, 'bitterness' AS "column",
  CASE WHEN n10 = 0 THEN 'STRING' WHEN i10 = 0 THEN 'INT' WHEN l10 = 0 THEN 'BIGINT' WHEN d10 = 0 THEN 'DOUBLE'
    WHEN t10 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'INT' AS declared_type FROM a
UNION ALL SELECT CAST(12 AS INTEGER) AS position, 'color' AS "column",
  CASE WHEN n11 = 0 THEN 'STRING' WHEN i11 = 0 THEN 'INT' WHEN l11 = 0 THEN 'BIGINT' WHEN d11 = 0 THEN 'DOUBLE'
    WHEN t11 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'INT' AS declared_type FROM a
UNION ALL SELECT CAST(13 AS INTEGER) AS position, 'ingredient_ratio' AS "column",
  CASE WHEN n12 = 0 THEN 'STRING' WHEN i12 = 0 THEN 'INT' WHEN l12 = 0 THEN 'BIGINT' WHEN d12 = 0 THEN 'DOUBLE'
    WHEN t12 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'STRING' AS declared_type FROM a
UNION ALL SELECT CAST(14 AS INTEGER) AS position, 'volume_produced' AS "column",
  CASE WHEN n13 = 0 THEN 'STRING' WHEN i13 = 0 THEN 'INT' WHEN l13 = 0 THEN 'BIGINT' WHEN d13 = 0 THEN 'DOUBLE'
    WHEN t13 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'INT' AS declared_type FROM a
UNION ALL SELECT CAST(15 AS INTEGER) AS position, 'total_sales' AS "column",
  CASE WHEN n14 = 0 THEN 'STRING' WHEN i14 = 0 THEN 'INT' WHEN l14 = 0 THEN 'BIGINT' WHEN d14 = 0 THEN 'DOUBLE'
    WHEN t14 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(16 AS INTEGER) AS position, 'quality_score' AS "column",
  CASE WHEN n15 = 0 THEN 'STRING' WHEN i15 = 0 THEN 'INT' WHEN l15 = 0 THEN 'BIGINT' WHEN d15 = 0 THEN 'DOUBLE'
    WHEN t15 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(17 AS INTEGER) AS position, 'brewhouse_efficiency' AS "column",
  CASE WHEN n16 = 0 THEN 'STRING' WHEN i16 = 0 THEN 'INT' WHEN l16 = 0 THEN 'BIGINT' WHEN d16 = 0 THEN 'DOUBLE'
    WHEN t16 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(18 AS INTEGER) AS position, 'loss_during_brewing' AS "column",
  CASE WHEN n17 = 0 THEN 'STRING' WHEN i17 = 0 THEN 'INT' WHEN l17 = 0 THEN 'BIGINT' WHEN d17 = 0 THEN 'DOUBLE'
    WHEN t17 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(19 AS INTEGER) AS position, 'loss_during_fermentation' AS "column",
  CASE WHEN n18 = 0 THEN 'STRING' WHEN i18 = 0 THEN 'INT' WHEN l18 = 0 THEN 'BIGINT' WHEN d18 = 0 THEN 'DOUBLE'
    WHEN t18 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
UNION ALL SELECT CAST(20 AS INTEGER) AS position, 'loss_during_bottling_kegging' AS "column",
  CASE WHEN n19 = 0 THEN 'STRING' WHEN i19 = 0 THEN 'INT' WHEN l19 = 0 THEN 'BIGINT' WHEN d19 = 0 THEN 'DOUBLE'
    WHEN t19 = 0 THEN 'TIMESTAMP' ELSE 'STRING' END AS inferred_type, 'DOUBLE' AS declared_type FROM a
