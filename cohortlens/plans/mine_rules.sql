-- Frequent itemsets as in frequent_answer_itemsets; every split of one into a
-- non-empty antecedent and the rest, kept at confidence >= 0.5.
WITH t AS (
    SELECT 'QE_I57_' || qe_i57 AS a, 'QE_I30_' || qe_i30 AS b, 'QE_I56_' || qe_i56 AS c
    FROM perception_answers
    WHERE qe_i57 IS NOT NULL AND qe_i30 IS NOT NULL AND qe_i56 IS NOT NULL
), n AS (SELECT count(*) AS n FROM t),
subsets AS (
    SELECT [a] AS s FROM t UNION ALL SELECT [b] FROM t UNION ALL SELECT [c] FROM t
    UNION ALL SELECT list_sort([a, b]) FROM t UNION ALL SELECT list_sort([a, c]) FROM t
    UNION ALL SELECT list_sort([b, c]) FROM t UNION ALL SELECT list_sort([a, b, c]) FROM t
),
freq AS (
    SELECT s AS items, count(*) / any_value(n.n) AS support
    FROM subsets, n GROUP BY s HAVING count(*) / any_value(n.n) >= 0.1
),
rules AS (
    SELECT x.items AS antecedents,
           list_sort(list_filter(u.items, lambda i: NOT list_contains(x.items, i))) AS consequents,
           x.support AS antecedent_support, u.support AS support
    FROM freq u JOIN freq x ON len(x.items) < len(u.items) AND list_has_all(u.items, x.items)
)
SELECT r.antecedents, r.consequents, r.antecedent_support, c.support AS consequent_support,
       r.support, r.support / r.antecedent_support AS confidence,
       r.support / r.antecedent_support / c.support AS lift,
       r.support - r.antecedent_support * c.support AS leverage,
       CASE WHEN r.support / r.antecedent_support = 1 THEN NULL
            ELSE (1 - c.support) / (1 - r.support / r.antecedent_support) END AS conviction
FROM rules r JOIN freq c ON c.items = r.consequents
WHERE r.support / r.antecedent_support >= 0.5
