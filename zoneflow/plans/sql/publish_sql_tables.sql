WITH devices AS (
    SELECT climac, min(seen_at) AS appeared, max(seen_at) AS vanished FROM usable GROUP BY climac
)
SELECT id AS area_id, coalesce(sum(n_pings), 0)::BIGINT AS n_pings, count(climac) AS n_devices,
    count(*) FILTER (first_seen = appeared) AS n_appeared,
    count(*) FILTER (last_seen = vanished) AS n_vanished
FROM area LEFT JOIN stays ON area_id = id LEFT JOIN devices USING (climac)
GROUP BY id
