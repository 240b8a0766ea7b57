WITH newest AS ({{newest_documents}}),
archive AS (
    SELECT climac, time, seen_at, x, y FROM newest
    UNION ALL
    SELECT climac, time, seen_at, x, y FROM usable ANTI JOIN newest USING (ping_id)
),
asked AS (
    SELECT TIMESTAMP '2024-03-15 06:00:00' AS origin_entrance,
        TIMESTAMP '2024-03-18 18:00:00' AS origin_exit
),
chosen AS (
    SELECT 1 AS run, [102, 103, 105]::BIGINT[] AS area_ids, archive.*
    FROM archive JOIN asked ON time BETWEEN epoch(origin_entrance) AND epoch(origin_exit)
)
SELECT climac, COLUMNS('^area\d_'), 1::BIGINT AS case_id, 'Long weekend' AS case_describe,
    route[1] AS origin_id, route[2:]::VARCHAR AS destination_id, asked.*
FROM ({{presence}}), asked WHERE follows
