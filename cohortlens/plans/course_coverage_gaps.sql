-- Courses present in some but not all respondent tables, with catalog membership.
WITH e AS (SELECT DISTINCT co_curso FROM exam_scores WHERE co_curso IS NOT NULL),
p AS (SELECT DISTINCT co_curso FROM perception_answers),
a AS (SELECT DISTINCT co_curso FROM admission_answers),
s AS (SELECT DISTINCT co_curso FROM study_answers),
allc AS (SELECT co_curso FROM e UNION SELECT co_curso FROM p UNION SELECT co_curso FROM a
         UNION SELECT co_curso FROM s),
flags AS (
  SELECT c.co_curso,
         c.co_curso IN (SELECT co_curso FROM e) AS in_exam_scores,
         c.co_curso IN (SELECT co_curso FROM p) AS in_perception,
         c.co_curso IN (SELECT co_curso FROM a) AS in_admission,
         c.co_curso IN (SELECT co_curso FROM s) AS in_study,
         c.co_curso IN (SELECT co_curso FROM course_catalog) AS in_catalog
  FROM allc c WHERE c.co_curso IS NOT NULL)
SELECT * FROM flags
WHERE NOT (in_exam_scores AND in_perception AND in_admission AND in_study)
