-- Per course, mean study effort with A..E as 1..5 after trimming and upper-casing.
WITH coded AS (
  SELECT co_curso,
         CASE upper(regexp_replace(qe_i23, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))
           WHEN 'A' THEN 1.0 WHEN 'B' THEN 2.0 WHEN 'C' THEN 3.0 WHEN 'D' THEN 4.0 WHEN 'E' THEN 5.0
         END AS o
  FROM study_answers)
SELECT co_curso, avg(o) AS qe_i23_ordinal, CAST(count(*) AS BIGINT) AS n_answers
FROM coded WHERE o IS NOT NULL AND co_curso IS NOT NULL
GROUP BY co_curso
