-- Rows of the core matrix and of its 80/20 train/test parts.
WITH scores AS (
  SELECT co_curso FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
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
  SELECT DISTINCT co_curso FROM study_answers
  WHERE upper(regexp_replace(qe_i23, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) IN ('A', 'B', 'C', 'D', 'E')),
n AS (SELECT count(*) AS n FROM scores JOIN ratings USING (co_curso) JOIN adm USING (co_curso)
      JOIN effort USING (co_curso))
SELECT CAST(n AS BIGINT) AS n_courses, CAST(n - ceil(0.2 * n) AS BIGINT) AS n_train,
       CAST(ceil(0.2 * n) AS BIGINT) AS n_test
FROM n
