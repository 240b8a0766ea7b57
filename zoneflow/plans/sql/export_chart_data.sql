WITH kept AS (
    SELECT 'area' || slot AS prefix, * FROM saved_slots
    WHERE area1_first_seen >= '2024-01-08 00:00:00' AND area1_last_seen <= '2024-03-03 23:59:59'
),
cells AS (
    SELECT prefix || '_first_seen' AS column_name, date_trunc('hour', first_seen) AS hour FROM kept
    UNION ALL SELECT prefix || '_last_seen', date_trunc('hour', last_seen) FROM kept
    UNION ALL BY NAME SELECT prefix || '_total' AS column_name, total FROM kept
    UNION ALL BY NAME SELECT prefix || '_category' AS column_name, category FROM kept
)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY hour, total, category))::INT AS bar_no,
    hour, total, category, count(*) AS n
FROM cells WHERE hour IS NOT NULL OR total IS NOT NULL OR category IS NOT NULL
GROUP BY column_name, hour, total, category
