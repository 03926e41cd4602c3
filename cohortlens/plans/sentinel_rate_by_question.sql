-- Share of numeric answers per rating question that are off-scale codes 6, 7 or 8.
WITH long AS (
  UNPIVOT (SELECT COLUMNS('^qe_i') FROM perception_answers) ON COLUMNS('^qe_i')
  INTO NAME question VALUE value),
parsed AS (
  SELECT question, TRY_CAST(regexp_extract(value, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS p
  FROM long)
SELECT question, CAST(count(p) AS BIGINT) AS n_answers,
       CAST(count(*) FILTER (WHERE p = 6) AS BIGINT) AS n_6,
       CAST(count(*) FILTER (WHERE p = 7) AS BIGINT) AS n_7,
       CAST(count(*) FILTER (WHERE p = 8) AS BIGINT) AS n_8,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE p IN (6, 7, 8)) / count(p) END AS off_scale_share
FROM parsed GROUP BY question
