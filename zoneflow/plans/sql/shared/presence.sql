-- One row per run and device of chosen(run, area_ids, climac, seen_at, x, y).
WITH spots AS (SELECT x, y FROM chosen),
slots AS (
    SELECT run, area_id, row_number() OVER (PARTITION BY run ORDER BY place) AS slot
    FROM (SELECT DISTINCT run, area_ids FROM chosen),
        unnest(area_ids) WITH ORDINALITY AS listed(area_id, place)
    WHERE area_id IN (SELECT id FROM area)
),
devices AS (
    SELECT run, climac, min(seen_at) AS main_first_seen, max(seen_at) AS main_last_seen,
        round_even((epoch_us(main_last_seen) - epoch_us(main_first_seen)) / 6e7, 0)::BIGINT
            AS main_total
    FROM chosen GROUP BY run, climac
),
by_area AS (
    SELECT run, climac, area_id, {{stay}}
    FROM chosen JOIN ({{hits}}) USING (x, y) GROUP BY run, climac, area_id
),
by_slot AS (
    SELECT devices.*, list(area_id ORDER BY slot) AS route,
        list(first_seen ORDER BY slot) AS firsts, list(last_seen ORDER BY slot) AS lasts,
        list(total ORDER BY slot) AS totals, list(category ORDER BY slot) AS categories
    FROM devices LEFT JOIN slots USING (run) LEFT JOIN by_area USING (run, climac, area_id)
    GROUP BY ALL
)
SELECT *,
    list_filter(range(1, len(route)), lambda h: (firsts[h] < firsts[h + 1]) IS NOT TRUE)[1]
        AS failed_hop,
    failed_hop IS NULL AS follows,
    firsts[1] AS area1_first_seen, lasts[1] AS area1_last_seen,
    totals[1] AS area1_total, categories[1] AS area1_category,
    firsts[2] AS area2_first_seen, lasts[2] AS area2_last_seen,
    totals[2] AS area2_total, categories[2] AS area2_category,
    firsts[3] AS area3_first_seen, lasts[3] AS area3_last_seen,
    totals[3] AS area3_total, categories[3] AS area3_category
FROM by_slot
