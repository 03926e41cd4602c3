-- Rows per respondent table loaded on or after 2022-03-01 UTC.
WITH t AS (
  SELECT 'exam_scores' AS table_name, co_curso, loaded_at FROM exam_scores
  UNION ALL SELECT 'perception_answers', co_curso, loaded_at FROM perception_answers
  UNION ALL SELECT 'admission_answers', co_curso, loaded_at FROM admission_answers
  UNION ALL SELECT 'study_answers', co_curso, loaded_at FROM study_answers)
SELECT table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2022-03-01 00:00:00+00') AS BIGINT) AS n_late,
       CAST(count(DISTINCT co_curso) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2022-03-01 00:00:00+00') AS BIGINT) AS n_courses_late,
       max(loaded_at) AS last_loaded_at
FROM t GROUP BY table_name
