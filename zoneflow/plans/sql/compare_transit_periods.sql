WITH arrivals AS (
    SELECT seen_at >= '2024-03-11' AS is_after, climac, area_id, min(time) AS reached
    FROM sightings WHERE seen_at >= '2024-03-04' AND seen_at < '2024-03-18' GROUP BY ALL
),
ranked AS (
    SELECT is_after, a.area_id AS from_area, b.area_id AS to_area, b.reached - a.reached AS seconds,
        count(*) OVER (PARTITION BY a.area_id, b.area_id, b.reached - a.reached) AS n_equal,
        rank() OVER (PARTITION BY a.area_id, b.area_id ORDER BY b.reached - a.reached) AS first_rank
    FROM arrivals a JOIN arrivals b USING (is_after, climac) WHERE a.reached < b.reached
),
pairs AS (
    SELECT from_area, to_area,
        count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
        median(seconds) FILTER (NOT is_after) AS median_before,
        median(seconds) FILTER (is_after) AS median_after,
        count(*) AS n, sum(n_equal * n_equal - 1) AS ties, max(n_equal) AS most_equal,
        sum(first_rank + (n_equal - 1) / 2) FILTER (is_after) - n_after * (n_after + 1) / 2 AS u
    FROM ranked GROUP BY from_area, to_area HAVING n_before > 0 AND n_after > 0
)
SELECT * EXCLUDE (n, ties, most_equal, u), u / (n_before * n_after) AS slower_share,
    CASE WHEN most_equal < n THEN
        (u - n_before * n_after / 2) / sqrt(n_before * n_after / 12 * (n + 1 - ties / (n * (n - 1))))
    END AS z_score
FROM pairs
