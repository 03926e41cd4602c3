-- Frequencies of distinct raw admission answers, most frequent first.
SELECT qe_i15 AS value, CAST(count(*) AS BIGINT) AS n_rows
FROM admission_answers WHERE qe_i15 IS NOT NULL
GROUP BY qe_i15
