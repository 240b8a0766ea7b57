SELECT climac, area_id, count(*) AS n_pings, {{stay}},
    max(CASE WHEN stored_at < '2024-03-08 07:00:00' THEN 1
        WHEN stored_at < '2024-03-13 17:00:00' THEN 2 ELSE 3 END) AS last_load
FROM sightings GROUP BY climac, area_id
