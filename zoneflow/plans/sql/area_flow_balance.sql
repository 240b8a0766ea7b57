WITH counted AS (SELECT * FROM sightings),
moves AS (
    SELECT area_id, unnest([first_seen, last_seen + INTERVAL 30 SECOND]) AS moved_at,
        unnest([true, false]) AS enters
    FROM ({{visits}})
),
periods AS (
    SELECT area_id, time_bucket(INTERVAL 15 MINUTE, moved_at) AS period_start,
        count(*) FILTER (enters) AS n_entries, count(*) FILTER (NOT enters) AS n_exits
    FROM moves GROUP BY ALL
)
SELECT *, (sum(n_entries - n_exits) OVER (PARTITION BY area_id ORDER BY period_start))::BIGINT
    AS n_inside
FROM periods
