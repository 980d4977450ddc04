-- Every raw record's packed ingredient ratio split into parts, with the brew ratio.
WITH split AS (
  SELECT batch_id, ingredient_ratio, string_split(ingredient_ratio, ':') AS _p FROM brew_batches
),
parts AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(_p[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(_p[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ingredient1,
    CASE WHEN regexp_full_match(regexp_replace(_p[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(_p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ingredient2,
    CASE WHEN regexp_full_match(regexp_replace(_p[3], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(_p[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ingredient3
  FROM split
)
SELECT batch_id, ingredient_ratio, CAST(len(_p) AS INTEGER) AS n_parts, ingredient1, ingredient2, ingredient3,
  ingredient1 / NULLIF(ingredient2 + ingredient3, 0) AS brew_ratio
FROM parts
