WITH chosen AS (
    SELECT * FROM request_pings WHERE processing_choice = 2 AND list_contains(area_ids, 103)
),
redrawn AS (
    SELECT * FROM edges WHERE area_id != 103
    UNION ALL VALUES (103, 100, 110, 200, 110), (103, 200, 110, 200, 150),
        (103, 200, 150, 100, 150), (103, 100, 150, 100, 110)
),
earlier AS ({{security_followers}}),
later AS (WITH edges AS (SELECT * FROM redrawn) {{security_followers}})
SELECT request_id, climac,
    CASE WHEN earlier.stays IS NULL THEN 'gained' WHEN later.stays IS NULL THEN 'lost'
        WHEN earlier.stays = later.stays THEN 'same' ELSE 'changed' END AS change,
    earlier.first_seen AS old_first_seen, earlier.last_seen AS old_last_seen,
    earlier.total AS old_total,
    later.first_seen AS new_first_seen, later.last_seen AS new_last_seen, later.total AS new_total
FROM earlier FULL JOIN later USING (request_id, climac)
