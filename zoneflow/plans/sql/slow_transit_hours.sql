WITH hops AS (
    SELECT from_area, date_trunc('hour', started_at) AS hour, seconds FROM transits
    WHERE (from_area, to_area) IN ((103, 105), (203, 205), (303, 305))
),
hours AS (
    SELECT from_area, hour, count(*) AS n_devices, median(seconds) AS median_seconds,
        (
            SELECT median(seconds) FROM hops earlier
            WHERE earlier.from_area = hops.from_area AND hour(earlier.hour) = hour(hops.hour)
                AND hops.hour::DATE - earlier.hour::DATE BETWEEN 1 AND 7
        ) AS usual_seconds
    FROM hops GROUP BY from_area, hour
)
SELECT *, (n_devices >= 3 AND median_seconds > 1.5 * usual_seconds) IS TRUE AS slow FROM hours
