-- The course key and every rating column, rows unchanged.
SELECT co_curso, COLUMNS('^qe_i') FROM perception_answers
