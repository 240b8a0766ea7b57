SELECT * FROM ({{suspects}})
