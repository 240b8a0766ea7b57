SELECT climac, area_id, seen_at::DATE AS day, min(seen_at) AS first_seen,
    list(seen_at ORDER BY seen_at)[99] AS alert_at
FROM timely_sightings GROUP BY ALL HAVING count(*) >= 99
