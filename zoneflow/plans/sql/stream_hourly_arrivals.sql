SELECT area_id, date_trunc('hour', first_seen) AS hour, count(*) AS n FROM stays GROUP BY ALL
