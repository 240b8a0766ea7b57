-- Presence over all time from check-in through security to the lounge.
WITH chosen AS (SELECT 1 AS run, [102, 103, 105] AS area_ids, * FROM usable)
SELECT * FROM ({{presence}})
