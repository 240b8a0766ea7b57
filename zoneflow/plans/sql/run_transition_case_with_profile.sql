WITH chosen AS (
    SELECT 1 AS run, [102, 103, 105, 106] AS area_ids, * FROM usable
    WHERE seen_at BETWEEN '2024-02-05 00:00:00' AND '2024-03-17 18:00:00'
),
arrivals AS (
    SELECT area1_first_seen, area1_last_seen, slot, first_seen FROM saved_slots
    UNION ALL
    SELECT area1_first_seen, area1_last_seen, generate_subscripts(firsts, 1), unnest(firsts)
    FROM ({{presence}}) WHERE follows
)
SELECT 'area' || slot || '_first_seen' AS column_name, date_trunc('hour', first_seen) AS hour,
    count(*) AS n
FROM arrivals
WHERE first_seen IS NOT NULL
    AND area1_first_seen >= '2024-02-05 00:00:00' AND area1_last_seen <= '2024-03-17 18:00:00'
GROUP BY ALL
