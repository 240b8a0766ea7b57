-- The visits in counted(climac, area_id, time, seen_at).
SELECT climac, area_id, visit_no::INT AS visit_no, count(*) AS n_pings, {{stay}}
FROM (
    SELECT *, 1 + sum(opens) OVER (PARTITION BY climac, area_id ORDER BY time) AS visit_no
    FROM (
        SELECT *,
            coalesce(time - lag(time) OVER (PARTITION BY climac, area_id ORDER BY time)
                > 300, false)::INT
                AS opens
        FROM counted
    )
)
GROUP BY climac, area_id, visit_no
