-- Mean valid score over respondents, respondents and courses per area, state and mode.
SELECT c.co_grupo, c.area_name, c.co_uf, c.co_modalidade, CAST(count(*) AS BIGINT) AS n_scores,
       avg(s.v) AS nt_ger, CAST(count(DISTINCT s.co_curso) AS BIGINT) AS n_courses
FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
      FROM exam_scores) s
JOIN course_catalog c ON c.co_curso = s.co_curso
WHERE s.v > 0
GROUP BY c.co_grupo, c.area_name, c.co_uf, c.co_modalidade
