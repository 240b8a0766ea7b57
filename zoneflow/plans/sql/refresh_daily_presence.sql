WITH chosen AS (SELECT seen_at::DATE AS run, [102, 103] AS area_ids, * FROM usable)
SELECT run AS day, climac, COLUMNS('^(main|area[12])_'),
    run IN (SELECT run FROM chosen WHERE stored_at >= '2024-03-15') AS refreshed
FROM ({{presence}})
