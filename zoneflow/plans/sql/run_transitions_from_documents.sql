WITH chosen AS (
    SELECT 1 AS run, [102, 103, 105] AS area_ids, * FROM ({{newest_documents}})
    WHERE seen_at BETWEEN '2024-03-18 00:00:00' AND '2024-03-18 23:59:59'
)
SELECT climac, COLUMNS('^area\d_') FROM ({{presence}}) WHERE follows
