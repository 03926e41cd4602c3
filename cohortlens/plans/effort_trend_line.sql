-- OLS line of course score on course study effort over the core matrix.
WITH scores AS (
  SELECT co_curso, avg(v) AS nt_ger
  FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
        FROM exam_scores) s
  WHERE v > 0 AND co_curso IS NOT NULL GROUP BY co_curso),
ratings AS (
  SELECT co_curso FROM (
    SELECT co_curso,
           TRY_CAST(regexp_extract(qe_i63, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS a,
           TRY_CAST(regexp_extract(qe_i57, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS b
    FROM perception_answers) p
  WHERE a IS NOT NULL AND b IS NOT NULL AND a NOT IN (6, 7, 8) AND b NOT IN (6, 7, 8)
  GROUP BY co_curso),
adm AS (SELECT DISTINCT co_curso FROM admission_answers WHERE qe_i15 IS NOT NULL),
effort AS (
  SELECT co_curso, avg(o) AS x
  FROM (SELECT co_curso,
               CASE upper(regexp_replace(qe_i23, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))
                 WHEN 'A' THEN 1.0 WHEN 'B' THEN 2.0 WHEN 'C' THEN 3.0 WHEN 'D' THEN 4.0 WHEN 'E' THEN 5.0
               END AS o
        FROM study_answers) s
  WHERE o IS NOT NULL GROUP BY co_curso),
m AS (SELECT s.nt_ger AS y, e.x FROM scores s JOIN ratings r USING (co_curso)
      JOIN adm a USING (co_curso) JOIN effort e USING (co_curso))
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CAST(count(*) AS BIGINT) AS n, min(x) AS x_min, max(x) AS x_max
FROM m
