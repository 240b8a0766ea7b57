WITH windows AS (
    SELECT DISTINCT area_id, date_trunc('hour', seen_at) AS hour, time // 30 AS window_no, climac
    FROM sightings
),
crowds AS (SELECT *, count(*) OVER (PARTITION BY area_id, window_no) AS present FROM windows),
series AS (
    SELECT id AS area_id, hour
    FROM area, range(TIMESTAMP '2024-03-04', TIMESTAMP '2024-03-18', INTERVAL 1 HOUR) AS hours(hour)
)
SELECT area_id, hour, count(DISTINCT climac) AS n_devices, count(climac) / 120 AS mean_present,
    coalesce(max(present), 0) AS max_present
FROM series LEFT JOIN crowds USING (area_id, hour) GROUP BY ALL
