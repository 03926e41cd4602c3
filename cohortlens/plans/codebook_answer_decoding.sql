-- Counts of each normalised rating, admission and study answer with its codebook label.
WITH long AS (
  SELECT upper(question) AS question, value FROM (
    UNPIVOT (SELECT COLUMNS('^qe_i') FROM perception_answers) ON COLUMNS('^qe_i')
    INTO NAME question VALUE value)
  UNION ALL SELECT 'QE_I15', qe_i15 FROM admission_answers WHERE qe_i15 IS NOT NULL
  UNION ALL SELECT 'QE_I23', qe_i23 FROM study_answers WHERE qe_i23 IS NOT NULL),
counts AS (
  SELECT question, upper(regexp_replace(value, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS code,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT c.question, c.code, b.label, b.off_scale, c.n_rows
FROM counts c LEFT JOIN (SELECT DISTINCT question, code, label, off_scale FROM answer_codebook) b
  ON b.question = c.question AND b.code = c.code
