-- The ids depend on which writer comes first. Here they follow the order of the descriptions.
WITH runs(run, area_ids) AS (
    VALUES ('Terminal 1', [102, 103, 105, 106]::BIGINT[]), ('Terminal 2', [202, 203, 205, 206]),
        ('Terminal 3', [302, 303, 305]), ('Arrivals', [108, 109])
),
chosen AS (
    SELECT * FROM runs, usable WHERE seen_at BETWEEN '2024-03-04 00:00:00' AND '2024-03-17 23:59:59'
)
SELECT climac, COLUMNS('^area\d_'), firsts[4] AS area4_first_seen, lasts[4] AS area4_last_seen,
    totals[4] AS area4_total, categories[4] AS area4_category,
    (FROM next_case) - 1 + dense_rank() OVER (ORDER BY run) AS case_id,
    run AS case_describe, route[1] AS origin_id, route[2:]::VARCHAR AS destination_id,
    TIMESTAMP '2024-03-04 00:00:00' AS origin_entrance,
    TIMESTAMP '2024-03-17 23:59:59' AS origin_exit
FROM ({{presence}}) WHERE follows
