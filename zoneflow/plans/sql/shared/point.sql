-- x and y of a row's position_text.
try((replace(position_text, '''', '"') ->> 'X')::DOUBLE) AS read_x,
try((replace(position_text, '''', '"') ->> 'Y')::DOUBLE) AS read_y,
CASE WHEN abs(read_x) < 1e9 AND abs(read_y) < 1e9 THEN read_x END AS x,
CASE WHEN abs(read_x) < 1e9 AND abs(read_y) < 1e9 THEN read_y END AS y
