SELECT 'area' || slot || '_category' AS column_name, category AS value, count(*) AS n
FROM saved_slots WHERE category IS NOT NULL GROUP BY ALL
