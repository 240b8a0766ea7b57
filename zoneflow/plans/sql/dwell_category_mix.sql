WITH dwells AS (
    SELECT area_id, seen_at::DATE AS day, {{stay}} FROM sightings GROUP BY climac, area_id, day
)
SELECT area_id, day, label AS category, count(*) FILTER (dwells.category = label) AS n_devices,
    coalesce(sum(total) FILTER (dwells.category = label), 0)::BIGINT AS minutes,
    n_devices / count(*) AS share
FROM dwells,
    unnest(['Just Seen', '1-9', '10-19', '20-29', '30-39', '40-49', '50+']) AS labels(label)
GROUP BY area_id, day, label
