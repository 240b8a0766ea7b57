WITH messages AS (SELECT DISTINCT * FROM ping_feed)
SELECT message_id, ping_id,
    CASE WHEN NOT readable THEN 'unreadable' WHEN climac IS NULL THEN 'no_device'
        WHEN NOT usable THEN 'bad_time' WHEN x IS NULL THEN 'no_point' ELSE 'ok' END AS status,
    if(usable, climac, NULL) AS climac, seen_at, if(usable, x, NULL) AS x, if(usable, y, NULL) AS y
FROM ({{documents}})
