-- Per institution: courses, valid scores, respondent- and course-weighted mean valid score.
WITH m AS (
  SELECT co_curso, avg(v) AS nt_ger, count(*) AS n_scores
  FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
        FROM exam_scores) s
  WHERE v > 0 AND co_curso IS NOT NULL GROUP BY co_curso)
SELECT c.co_ies, CAST(count(*) AS BIGINT) AS n_courses, CAST(sum(m.n_scores) AS BIGINT) AS n_scores,
       sum(m.nt_ger * m.n_scores) / sum(m.n_scores) AS mean_by_respondent,
       avg(m.nt_ger) AS mean_by_course
FROM m JOIN course_catalog c ON c.co_curso = m.co_curso
GROUP BY c.co_ies
