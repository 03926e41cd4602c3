-- Per-area rules as in rules_by_area, with the area's complete transactions and
-- the transactions holding both sides of each rule.
WITH t AS (
    SELECT k.co_grupo, 'QE_I57_' || p.qe_i57 AS a, 'QE_I30_' || p.qe_i30 AS b,
           'QE_I56_' || p.qe_i56 AS c
    FROM perception_answers p JOIN course_catalog k ON k.co_curso = p.co_curso
    WHERE p.qe_i57 IS NOT NULL AND p.qe_i30 IS NOT NULL AND p.qe_i56 IS NOT NULL
), n AS (SELECT co_grupo, count(*) AS n FROM t GROUP BY co_grupo),
subsets AS (
    SELECT co_grupo, [a] AS s FROM t UNION ALL SELECT co_grupo, [b] FROM t
    UNION ALL SELECT co_grupo, [c] FROM t
    UNION ALL SELECT co_grupo, list_sort([a, b]) FROM t
    UNION ALL SELECT co_grupo, list_sort([a, c]) FROM t
    UNION ALL SELECT co_grupo, list_sort([b, c]) FROM t
    UNION ALL SELECT co_grupo, list_sort([a, b, c]) FROM t
),
freq AS (
    SELECT s.co_grupo, s.s AS items, count(*) AS n_rows, any_value(n.n) AS n_transactions,
           count(*) / any_value(n.n) AS support
    FROM subsets s JOIN n ON n.co_grupo = s.co_grupo
    GROUP BY s.co_grupo, s.s HAVING count(*) / any_value(n.n) >= 0.25
),
rules AS (
    SELECT u.co_grupo, x.items AS antecedents,
           list_sort(list_filter(u.items, lambda i: NOT list_contains(x.items, i))) AS consequents,
           x.support AS antecedent_support, u.support AS support, u.n_rows,
           u.n_transactions
    FROM freq u JOIN freq x ON x.co_grupo = u.co_grupo AND len(x.items) < len(u.items)
                            AND list_has_all(u.items, x.items)
)
SELECT r.co_grupo, r.antecedents, r.consequents, r.n_transactions, r.n_rows AS n_rule_rows,
       r.support,
       r.support / r.antecedent_support AS confidence,
       r.support / r.antecedent_support / c.support AS lift
FROM rules r JOIN freq c ON c.co_grupo = r.co_grupo AND c.items = r.consequents
WHERE r.support / r.antecedent_support >= 0.7
