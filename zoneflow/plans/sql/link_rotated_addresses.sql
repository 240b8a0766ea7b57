SELECT * FROM ({{chains}})
