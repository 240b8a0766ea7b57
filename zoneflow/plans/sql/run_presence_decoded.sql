WITH chosen AS (
    SELECT 1 AS run, [102, 103, 105] AS area_ids, climac,
        make_timestamp(round(window_start * 1e6)::BIGINT) AS seen_at,
        CASE WHEN abs(position_xy.x) < 1e9 THEN position_xy.x END AS x,
        CASE WHEN abs(position_xy.y) < 1e9 THEN position_xy.y END AS y
    FROM decoded_pings
    WHERE climac IS NOT NULL AND isfinite(window_start)
        AND window_start > 0 AND window_start < 4102444800
)
SELECT climac, COLUMNS('^(main|area\d)_') FROM ({{presence}})
