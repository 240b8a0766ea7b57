WITH suspects AS ({{suspects}}),
phone_fixes AS (SELECT * FROM fixes ANTI JOIN suspects USING (climac)),
chained AS (WITH fixes AS (SELECT * FROM phone_fixes) SELECT * FROM ({{chains}})),
chosen AS (
    SELECT 1 AS run, [102, 103, 105] AS area_ids, coalesce(chain_id, climac) AS climac,
        seen_at, x, y
    FROM usable ANTI JOIN suspects USING (climac) LEFT JOIN chained USING (climac)
)
SELECT climac, COLUMNS('^area\d_') FROM ({{presence}}) WHERE follows
