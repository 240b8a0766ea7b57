WITH chosen AS (
    SELECT 1 AS run, [102, 103, 105] AS area_ids, * FROM usable
    WHERE seen_at BETWEEN '2024-03-04 06:00:00' AND '2024-03-17 18:00:00'
)
SELECT climac, COLUMNS('^(main|area\d)_') FROM ({{presence}})
