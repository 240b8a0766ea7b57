SELECT 'area' || slot || '_first_seen' AS column_name, date_trunc('hour', first_seen) AS hour,
    count(*) AS n
FROM saved_slots
WHERE first_seen IS NOT NULL
    AND area1_first_seen >= '2024-01-15 06:00:00' AND area1_last_seen <= '2024-03-01 18:00:00'
GROUP BY ALL
