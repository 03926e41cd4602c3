-- Respondent rows whose course code the catalog lacks, per table and code.
WITH t AS (
  SELECT 'exam_scores' AS table_name, co_curso FROM exam_scores
  UNION ALL SELECT 'perception_answers', co_curso FROM perception_answers
  UNION ALL SELECT 'admission_answers', co_curso FROM admission_answers
  UNION ALL SELECT 'study_answers', co_curso FROM study_answers)
SELECT table_name, co_curso, CAST(count(*) AS BIGINT) AS n_rows
FROM t WHERE co_curso IS NOT NULL AND co_curso NOT IN (SELECT co_curso FROM course_catalog)
GROUP BY table_name, co_curso
