SELECT climac, COLUMNS('^area\d_') FROM ({{lounge_presence}}) WHERE follows
