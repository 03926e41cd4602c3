-- Every non-empty subset of each complete transaction, counted; kept at support >= 0.1.
WITH t AS (
    SELECT row_number() OVER () AS tid, 'QE_I57_' || qe_i57 AS a, 'QE_I30_' || qe_i30 AS b,
           'QE_I56_' || qe_i56 AS c
    FROM perception_answers
    WHERE qe_i57 IS NOT NULL AND qe_i30 IS NOT NULL AND qe_i56 IS NOT NULL
), n AS (SELECT count(*) AS n FROM t),
subsets AS (
    SELECT [a] AS s FROM t UNION ALL SELECT [b] FROM t UNION ALL SELECT [c] FROM t
    UNION ALL SELECT list_sort([a, b]) FROM t UNION ALL SELECT list_sort([a, c]) FROM t
    UNION ALL SELECT list_sort([b, c]) FROM t UNION ALL SELECT list_sort([a, b, c]) FROM t
)
SELECT s AS items, CAST(len(s) AS INTEGER) AS length, count(*) AS n_rows,
       count(*) / any_value(n.n) AS support
FROM subsets, n
GROUP BY s
HAVING count(*) / any_value(n.n) >= 0.1
