-- Per-course segmentation matrix: mean score with zeros counted and raw
-- shares of each infrastructure rating and each admission route.
WITH scores AS (
  SELECT co_curso, avg(v) AS nt_ger
  FROM (SELECT co_curso, TRY_CAST(regexp_extract(nt_ger, '^[\s\pZ\x{0B}\x{85}]*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)[\s\pZ\x{0B}\x{85}]*$', 1) AS DOUBLE) AS v
        FROM exam_scores) s
  WHERE v IS NOT NULL AND co_curso IS NOT NULL GROUP BY co_curso),
infra_rows AS (SELECT co_curso, qe_i63 AS v FROM perception_answers WHERE qe_i63 IS NOT NULL),
infra AS (
  SELECT co_curso, MAP(list(v ORDER BY v), list(share ORDER BY v)) AS qe_i63_shares
  FROM (SELECT t.co_curso, d.v, coalesce(c.c, 0) / t.n AS share
        FROM (SELECT co_curso, count(*) AS n FROM infra_rows WHERE co_curso IS NOT NULL GROUP BY co_curso) t
        CROSS JOIN (SELECT DISTINCT v FROM infra_rows) d
        LEFT JOIN (SELECT co_curso, v, count(*) AS c FROM infra_rows GROUP BY co_curso, v) c
          ON c.co_curso = t.co_curso AND c.v = d.v) g
  GROUP BY co_curso),
adm_rows AS (SELECT co_curso, qe_i15 AS v FROM admission_answers WHERE qe_i15 IS NOT NULL),
adm AS (
  SELECT co_curso, MAP(list(v ORDER BY v), list(share ORDER BY v)) AS qe_i15_shares
  FROM (SELECT t.co_curso, d.v, coalesce(c.c, 0) / t.n AS share
        FROM (SELECT co_curso, count(*) AS n FROM adm_rows WHERE co_curso IS NOT NULL GROUP BY co_curso) t
        CROSS JOIN (SELECT DISTINCT v FROM adm_rows) d
        LEFT JOIN (SELECT co_curso, v, count(*) AS c FROM adm_rows GROUP BY co_curso, v) c
          ON c.co_curso = t.co_curso AND c.v = d.v) g
  GROUP BY co_curso)
SELECT s.co_curso, s.nt_ger, i.qe_i63_shares, a.qe_i15_shares
FROM scores s JOIN infra i ON i.co_curso = s.co_curso JOIN adm a ON a.co_curso = s.co_curso
