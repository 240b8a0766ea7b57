WITH routes(run, area_ids) AS (
    VALUES (1, [102, 103, 105]), (2, [202, 203, 205]), (3, [302, 303, 305])
),
chosen AS (
    SELECT * FROM routes, usable
    WHERE seen_at BETWEEN '2024-03-04 06:00:00' AND '2024-03-17 18:00:00'
)
SELECT run AS terminal, climac, COLUMNS('^area\d_') FROM ({{presence}}) WHERE follows
