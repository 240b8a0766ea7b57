SELECT climac, window_start AS time, position_text AS position FROM pings
WHERE time BETWEEN epoch(TIMESTAMP '2024-03-04 06:00:00') AND epoch(TIMESTAMP '2024-03-17 18:00:00')
