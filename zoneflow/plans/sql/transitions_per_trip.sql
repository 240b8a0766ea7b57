WITH gaps AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY climac ORDER BY time), 0) AS gap
    FROM usable
),
chosen AS (
    SELECT 1 + sum((gap > 14400)::INT) OVER (PARTITION BY climac ORDER BY time) AS run,
        [102, 103, 105] AS area_ids, *
    FROM gaps
)
SELECT climac, run::INT AS trip_no, main_first_seen AS trip_start, main_last_seen AS trip_end,
    COLUMNS('^area\d_'), epoch(area3_first_seen - area1_first_seen)::BIGINT AS transit_seconds
FROM ({{presence}}) WHERE follows
