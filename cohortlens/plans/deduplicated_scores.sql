-- One exam row per respondent: the most recently loaded version.
SELECT resp_id, co_curso, tp_pres, nt_ger, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY resp_id ORDER BY loaded_at DESC) AS rn
      FROM exam_scores) t
WHERE rn = 1
