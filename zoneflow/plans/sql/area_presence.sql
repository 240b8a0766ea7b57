SELECT climac, COLUMNS('^(main|area\d)_') FROM ({{lounge_presence}})
