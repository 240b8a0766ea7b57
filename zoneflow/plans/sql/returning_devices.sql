WITH days AS (
    SELECT DISTINCT climac, seen_at::DATE AS day,
        min(seen_at::DATE) OVER (PARTITION BY climac) AS first_day
    FROM usable
),
cohorts AS (SELECT first_day, count(DISTINCT climac) AS n FROM days GROUP BY first_day)
SELECT first_day, (day - first_day)::INT AS days_later, count(*) AS n_devices, count(*) / n AS share
FROM days JOIN cohorts USING (first_day) GROUP BY first_day, day, n
