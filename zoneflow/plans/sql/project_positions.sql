SELECT climac, window_start AS time, position_text AS position FROM pings
