WITH chosen AS (SELECT 1 AS run, [102, 103, 105, 106]::BIGINT[] AS area_ids, * FROM usable)
SELECT climac, failed_hop::INT AS hop, route[hop + 1] AS to_area,
    CASE WHEN firsts[hop + 1] IS NULL THEN 'never_seen'
        WHEN firsts[hop + 1] = firsts[hop] THEN 'tie' ELSE 'seen_earlier' END AS reason,
    firsts[hop] AS reached_at, main_last_seen AS last_heard
FROM ({{presence}}) WHERE firsts[1] IS NOT NULL AND NOT follows
