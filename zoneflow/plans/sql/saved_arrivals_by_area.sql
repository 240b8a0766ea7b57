SELECT area_id, date_trunc('hour', first_seen) AS hour, count(DISTINCT climac) AS n_devices,
    count(DISTINCT case_id) AS n_cases
FROM saved_slots JOIN case_slots USING (case_id, slot)
WHERE first_seen IS NOT NULL AND climac IS NOT NULL GROUP BY ALL
