-- Per course, share of answering rows in each normalised admission route.
WITH adm AS (
  SELECT co_curso, upper(regexp_replace(qe_i15, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS v
  FROM admission_answers WHERE qe_i15 IS NOT NULL),
dom AS (SELECT DISTINCT v FROM adm),
tot AS (SELECT co_curso, count(*) AS n FROM adm WHERE co_curso IS NOT NULL GROUP BY co_curso),
cnt AS (SELECT co_curso, v, count(*) AS c FROM adm GROUP BY co_curso, v),
grid AS (
  SELECT t.co_curso, d.v, coalesce(c.c, 0) / t.n AS share
  FROM tot t CROSS JOIN dom d LEFT JOIN cnt c ON c.co_curso = t.co_curso AND c.v = d.v)
SELECT co_curso, MAP(list(v ORDER BY v), list(share ORDER BY v)) AS qe_i15_shares
FROM grid GROUP BY co_curso
