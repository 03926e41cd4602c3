-- Respondent scores that parse as plain numbers and are above zero.
SELECT co_curso, v AS nt_ger
FROM (SELECT co_curso,
             TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
      FROM exam_scores) s
WHERE v > 0
