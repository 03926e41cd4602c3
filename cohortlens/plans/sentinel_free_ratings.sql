-- Perception rows with every rating parsed; rows holding 6, 7 or 8 in any rating dropped.
WITH parsed AS (
  SELECT co_curso,
         TRY_CAST(regexp_extract(COLUMNS('^qe_i'), '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE)
  FROM perception_answers)
SELECT * FROM parsed
WHERE COLUMNS('^qe_i') IS NULL OR COLUMNS('^qe_i') NOT IN (6, 7, 8)
