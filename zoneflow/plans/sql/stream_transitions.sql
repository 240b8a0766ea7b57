SELECT climac, COLUMNS('^area\d_'),
    epoch(area3_first_seen - area1_first_seen)::BIGINT AS transit_seconds
FROM ({{lounge_presence}}) WHERE follows
