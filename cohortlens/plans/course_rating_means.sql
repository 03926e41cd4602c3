-- Per course, mean of each rating over its numeric answers, after dropping off-scale rows.
WITH parsed AS (
  SELECT co_curso,
         TRY_CAST(regexp_extract(COLUMNS('^qe_i'), '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE)
  FROM perception_answers),
kept AS (
  SELECT * FROM parsed
  WHERE COLUMNS('^qe_i') IS NULL OR COLUMNS('^qe_i') NOT IN (6, 7, 8))
SELECT co_curso, avg(COLUMNS('^qe_i'))
FROM kept WHERE co_curso IS NOT NULL
GROUP BY co_curso
