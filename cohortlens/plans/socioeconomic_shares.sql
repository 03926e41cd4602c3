-- Per course: for each socio-economic item, every raw value seen in the table
-- mapped to its share of the course's rows (NULL answers in the denominator).
WITH base AS (
    SELECT co_curso, co_rs_i1, co_rs_i2, co_rs_i3, co_rs_i4, co_rs_i5, co_rs_i6, co_rs_i7,
           co_rs_i8, co_rs_i9
    FROM exam_scores
),
long AS (
    UNPIVOT base ON co_rs_i1, co_rs_i2, co_rs_i3, co_rs_i4, co_rs_i5, co_rs_i6, co_rs_i7,
                   co_rs_i8, co_rs_i9
    INTO NAME item VALUE v
),
domain AS (SELECT DISTINCT item, v FROM long),
courses AS (
    SELECT co_curso, count(*) AS n FROM exam_scores WHERE co_curso IS NOT NULL GROUP BY co_curso
),
counts AS (
    SELECT co_curso, item, v, count(*) AS k FROM long WHERE co_curso IS NOT NULL
    GROUP BY co_curso, item, v
),
shares AS (
    SELECT g.co_curso, g.item,
           map_from_entries(list({'k': g.v, 'v': coalesce(c.k, 0) / g.n})) AS m
    FROM (SELECT courses.co_curso, courses.n, domain.item, domain.v FROM courses, domain) g
    LEFT JOIN counts c ON c.co_curso = g.co_curso AND c.item = g.item AND c.v = g.v
    GROUP BY g.co_curso, g.item
)
SELECT co_curso,
       any_value(m) FILTER (WHERE item = 'co_rs_i1') AS co_rs_i1_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i2') AS co_rs_i2_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i3') AS co_rs_i3_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i4') AS co_rs_i4_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i5') AS co_rs_i5_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i6') AS co_rs_i6_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i7') AS co_rs_i7_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i8') AS co_rs_i8_shares,
       any_value(m) FILTER (WHERE item = 'co_rs_i9') AS co_rs_i9_shares
FROM shares
GROUP BY co_curso
