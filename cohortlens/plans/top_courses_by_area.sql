-- The ten best courses by mean valid score per subject area, among courses with 10+ scores.
WITH m AS (
  SELECT co_curso, avg(v) AS nt_ger, count(*) AS n_scores
  FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
        FROM exam_scores) s
  WHERE v > 0 AND co_curso IS NOT NULL GROUP BY co_curso),
r AS (
  SELECT c.co_grupo, CAST(row_number() OVER (PARTITION BY c.co_grupo ORDER BY m.nt_ger DESC, m.co_curso) AS INTEGER) AS rank,
         m.co_curso, c.course_name, m.nt_ger, CAST(m.n_scores AS BIGINT) AS n_scores
  FROM m JOIN course_catalog c ON c.co_curso = m.co_curso
  WHERE m.n_scores >= 10)
SELECT * FROM r WHERE rank <= 10
