WITH newest AS ({{newest_documents}})
SELECT ping_id, climac, floor(time)::BIGINT AS window_start, x, y,
    if(ping_id IN (SELECT ping_id FROM pings), 'updated', 'inserted') AS change
FROM newest
UNION ALL
SELECT ping_id, climac, time, x, y, 'kept' FROM points ANTI JOIN newest USING (ping_id)
