SELECT ping_id, ping_id IN (SELECT ping_id FROM matches WHERE area_id = 102) AS inside FROM pings
