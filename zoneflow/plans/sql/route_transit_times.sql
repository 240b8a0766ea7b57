WITH chosen AS (SELECT 1 AS run, [102, 103, 105, 106]::BIGINT[] AS area_ids, * FROM usable),
hops AS (
    SELECT climac, hop::INT AS hop, route[hop] AS from_area, route[hop + 1] AS to_area,
        firsts[hop] AS started_at, firsts[hop + 1] AS arrived_at
    FROM ({{presence}}), unnest(range(1, len(route))) AS listed(hop) WHERE follows
)
SELECT climac, hop, from_area, to_area, started_at, max(seen_at) AS left_at, arrived_at,
    epoch(arrived_at - started_at)::BIGINT AS transit_seconds,
    epoch(arrived_at - left_at)::BIGINT AS between_seconds
FROM hops JOIN sightings USING (climac) WHERE area_id = from_area AND seen_at < arrived_at
GROUP BY climac, hop, from_area, to_area, started_at, arrived_at
