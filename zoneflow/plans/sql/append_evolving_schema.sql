WITH presence AS ({{lounge_presence}})
SELECT climac, COLUMNS('^main_') FROM presence
UNION ALL BY NAME
SELECT climac, COLUMNS('^(main|area\d)_') FROM presence
