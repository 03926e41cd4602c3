-- Per-course regression matrix: valid score mean, two rating means over rows
-- free of codes 6/7/8, normalised admission shares and study effort 1..5.
WITH scores AS (
  SELECT co_curso, avg(v) AS nt_ger
  FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
        FROM exam_scores) s
  WHERE v > 0 AND co_curso IS NOT NULL GROUP BY co_curso),
ratings AS (
  SELECT co_curso, avg(a) AS qe_i63, avg(b) AS qe_i57
  FROM (SELECT co_curso,
               TRY_CAST(regexp_extract(qe_i63, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS a,
               TRY_CAST(regexp_extract(qe_i57, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS b
        FROM perception_answers) p
  WHERE a IS NOT NULL AND b IS NOT NULL AND a NOT IN (6, 7, 8) AND b NOT IN (6, 7, 8)
    AND co_curso IS NOT NULL
  GROUP BY co_curso),
adm AS (
  SELECT co_curso, upper(regexp_replace(qe_i15, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS v
  FROM admission_answers WHERE qe_i15 IS NOT NULL),
dom AS (SELECT DISTINCT v FROM adm),
tot AS (SELECT co_curso, count(*) AS n FROM adm WHERE co_curso IS NOT NULL GROUP BY co_curso),
cnt AS (SELECT co_curso, v, count(*) AS c FROM adm GROUP BY co_curso, v),
admission AS (
  SELECT co_curso, MAP(list(v ORDER BY v), list(share ORDER BY v)) AS qe_i15_shares
  FROM (SELECT t.co_curso, d.v, coalesce(c.c, 0) / t.n AS share
        FROM tot t CROSS JOIN dom d LEFT JOIN cnt c ON c.co_curso = t.co_curso AND c.v = d.v) g
  GROUP BY co_curso),
effort AS (
  SELECT co_curso, avg(o) AS qe_i23_ordinal
  FROM (SELECT co_curso,
               CASE upper(regexp_replace(qe_i23, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))
                 WHEN 'A' THEN 1.0 WHEN 'B' THEN 2.0 WHEN 'C' THEN 3.0 WHEN 'D' THEN 4.0 WHEN 'E' THEN 5.0
               END AS o
        FROM study_answers) s
  WHERE o IS NOT NULL AND co_curso IS NOT NULL GROUP BY co_curso)
SELECT s.co_curso, s.nt_ger, r.qe_i63, r.qe_i57, a.qe_i15_shares, e.qe_i23_ordinal
FROM scores s
JOIN ratings r ON r.co_curso = s.co_curso
JOIN admission a ON a.co_curso = s.co_curso
JOIN effort e ON e.co_curso = s.co_curso
