-- Admission and study codes trimmed of Unicode white space and upper-cased, with row counts.
SELECT table_name, code, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT 'admission_answers' AS table_name,
             upper(regexp_replace(qe_i15, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS code
      FROM admission_answers WHERE qe_i15 IS NOT NULL
      UNION ALL
      SELECT 'study_answers',
             upper(regexp_replace(qe_i23, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))
      FROM study_answers WHERE qe_i23 IS NOT NULL) t
GROUP BY table_name, code
