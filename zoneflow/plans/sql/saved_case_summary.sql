WITH timed AS (
    SELECT DISTINCT *,
        epoch(coalesce(area3_first_seen, area2_first_seen) - area1_first_seen) AS seconds
    FROM wifi_main WHERE climac IS NOT NULL
),
cases AS (
    SELECT id, origin_id, replace(destination_id, ' ', '') AS destinations,
        count(DISTINCT climac) AS n_devices, median(seconds) FILTER (seconds > 0) AS median_seconds
    FROM odcase LEFT JOIN timed ON id = case_id GROUP BY ALL
)
SELECT id AS case_id, n_devices, median_seconds, lag(id) OVER same_route AS previous_id,
    median_seconds - lag(median_seconds) OVER same_route AS change_seconds
FROM cases WINDOW same_route AS (PARTITION BY origin_id, destinations ORDER BY id)
