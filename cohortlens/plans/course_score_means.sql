-- Mean valid score and number of valid scores per course.
SELECT co_curso, avg(v) AS nt_ger, CAST(count(*) AS BIGINT) AS n_scores
FROM (SELECT co_curso,
             TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
      FROM exam_scores) s
WHERE v > 0 AND co_curso IS NOT NULL
GROUP BY co_curso
