SELECT * FROM companions
