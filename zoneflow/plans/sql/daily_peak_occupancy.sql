WITH spans AS (
    SELECT DISTINCT area_id, climac, day_no, greatest(time, day_no * 86400) AS since,
        least(time + 300, day_no * 86400 + 86400) AS till
    FROM (SELECT *, unnest([time // 86400, (time + 299) // 86400]) AS day_no FROM sightings)
),
moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY area_id, day_no ORDER BY moment) - moment AS held
    FROM (SELECT DISTINCT area_id, day_no, unnest([since, till]) AS moment FROM spans)
),
crowds AS (
    SELECT area_id, make_timestamp(moment * 1000000) AS moment_at, held,
        count(DISTINCT climac) AS present
    FROM moments JOIN spans USING (area_id, day_no) WHERE since <= moment AND moment < till
    GROUP BY area_id, day_no, moment, held
    QUALIFY present = max(present) OVER (PARTITION BY area_id, day_no)
)
SELECT area_id, moment_at::DATE AS day, present AS peak_devices, min(moment_at) AS peak_at,
    sum(held)::BIGINT AS peak_seconds
FROM crowds GROUP BY ALL
