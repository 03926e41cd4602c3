-- Course key and raw score of the exam rows of one course.
SELECT co_curso, nt_ger FROM exam_scores WHERE co_curso = 5000021
