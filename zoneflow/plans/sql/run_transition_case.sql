WITH chosen AS (
    SELECT 1 AS run, [102, 103, 105]::BIGINT[] AS area_ids, * FROM usable
    WHERE seen_at BETWEEN '2024-03-04 06:00:00' AND '2024-03-17 18:00:00'
)
SELECT climac, COLUMNS('^area\d_'), case_id, 'Check-in to lounge' AS case_describe,
    route[1] AS origin_id, route[2:]::VARCHAR AS destination_id,
    TIMESTAMP '2024-03-04 06:00:00' AS origin_entrance,
    TIMESTAMP '2024-03-17 18:00:00' AS origin_exit
FROM ({{presence}}), next_case WHERE follows
