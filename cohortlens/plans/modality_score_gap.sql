-- In-person minus distance mean valid score over respondents, per subject area.
WITH v AS (
  SELECT c.co_grupo, c.co_modalidade, s.v
  FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
        FROM exam_scores) s
  JOIN course_catalog c ON c.co_curso = s.co_curso
  WHERE s.v > 0)
SELECT co_grupo, avg(v) FILTER (WHERE co_modalidade = 1) AS mean_in_person,
       avg(v) FILTER (WHERE co_modalidade = 0) AS mean_distance,
       avg(v) FILTER (WHERE co_modalidade = 1) - avg(v) FILTER (WHERE co_modalidade = 0) AS gap
FROM v GROUP BY co_grupo
