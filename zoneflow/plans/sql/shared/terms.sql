-- The decoded views of a site's tables that every definition may use.
points AS (
    SELECT ping_id, climac, window_start AS time, stored_at, position_text,
        coalesce(climac IS NOT NULL AND time > 0 AND time < 4102444800, false) AS usable,
        CASE WHEN usable THEN make_timestamp(time * 1000000) END AS seen_at,
        {{point}}
    FROM pings
),
usable AS (SELECT * FROM points WHERE usable),
corners AS (
    SELECT id AS area_id, vertex_no::INT AS vertex_no,
        try_cast(corner ->> 'lat' AS DOUBLE) AS x, try_cast(corner ->> 'lng' AS DOUBLE) AS y
    FROM (SELECT id, try(json_extract(cordinate, '$[*]')) AS ring FROM area),
        unnest(ring) WITH ORDINALITY AS listed(corner, vertex_no)
),
vertices AS (
    SELECT * FROM corners
    QUALIFY bool_and(coalesce(abs(x) < 1e9 AND abs(y) < 1e9, false)) OVER (PARTITION BY area_id)
),
edges AS (
    SELECT area_id, x AS x1, y AS y1,
        coalesce(lead(x) OVER ring, first_value(x) OVER ring) AS x2,
        coalesce(lead(y) OVER ring, first_value(y) OVER ring) AS y2
    FROM vertices
    WINDOW ring AS (PARTITION BY area_id ORDER BY vertex_no)
),
ping_hits AS (WITH spots AS (SELECT x, y FROM points) {{hits}}),
matches AS (SELECT * FROM points JOIN ping_hits USING (x, y)),
sightings AS (SELECT * FROM matches WHERE usable),
timely AS (SELECT * FROM usable WHERE epoch(stored_at) - time BETWEEN 0 AND 3600),
timely_sightings AS (SELECT * FROM timely JOIN ping_hits USING (x, y)),
stays AS (
    SELECT climac, area_id, min(time) AS reached, count(*) AS n_pings, {{stay}}
    FROM sightings GROUP BY climac, area_id
),
steps AS (
    SELECT climac, area_id AS from_area, lead(area_id) OVER itinerary AS to_area, reached,
        lead(reached) OVER itinerary - reached AS seconds
    FROM stays
    WINDOW itinerary AS (PARTITION BY climac ORDER BY reached, area_id)
),
transits AS (
    SELECT climac, a.area_id AS from_area, b.area_id AS to_area, a.first_seen AS started_at,
        b.reached - a.reached AS seconds
    FROM stays a JOIN stays b USING (climac) WHERE a.reached < b.reached
),
fixes AS (
    SELECT climac, time, seen_at, x, y FROM usable WHERE x IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY climac, time ORDER BY ping_id DESC) = 1
),
companions AS (
    SELECT a.climac AS climac_a, b.climac AS climac_b, count(*) AS n_meetings,
        count(DISTINCT (floor(a.x / 50), floor(a.y / 50))) AS n_cells,
        min(a.seen_at) AS first_met, max(a.seen_at) AS last_met
    FROM fixes a JOIN fixes b USING (time)
    WHERE a.climac < b.climac AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 4
    GROUP BY ALL HAVING n_meetings >= 5 AND n_cells >= 3
),
requests AS (
    SELECT *,
        try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS start_at,
        try_strptime(end_datetime, '%Y-%m-%d %H:%M:%S') AS end_at,
        start_at IS NOT NULL AND end_at IS NOT NULL AS bounded,
        list_filter(area_ids, lambda entry: list_contains(known_ids, entry)) AS route,
        CASE
            WHEN coalesce(processing_choice NOT IN (1, 2), true) THEN 'bad_mode'
            WHEN start_datetime IS DISTINCT FROM start_at::VARCHAR
                OR end_datetime IS DISTINCT FROM end_at::VARCHAR THEN 'bad_range'
            WHEN area_ids IS NULL OR list_count(area_ids) < len(area_ids)
                OR (processing_choice = 2 AND len(route) = 0) THEN 'bad_areas'
            WHEN processing_choice = 1
                AND NOT regexp_full_match(coalesce(table_name, ''), '[A-Za-z0-9_]+')
                THEN 'bad_table_name'
            WHEN NOT regexp_full_match(coalesce(graph_choice, ''), ' *[YyNn] *')
                THEN 'bad_graph_choice'
            ELSE 'ok'
        END AS status
    FROM job_requests, (SELECT list(id) AS known_ids FROM area)
),
request_pings AS (
    SELECT request_id AS run, processing_choice, area_ids, climac, seen_at, x, y
    FROM requests JOIN usable ON NOT bounded OR seen_at BETWEEN start_at AND end_at
    WHERE status = 'ok'
),
case_slots AS (
    SELECT id AS case_id, (row_number() OVER (PARTITION BY id ORDER BY place))::INT AS slot, area_id
    FROM odcase,
        unnest(list_prepend(origin_id, try_cast(destination_id AS BIGINT[])))
            WITH ORDINALITY AS listed(area_id, place)
    WHERE regexp_full_match(destination_id, '\s*\[\s*(-?\d+\s*(,\s*-?\d+\s*)*)?\]\s*')
        AND area_id IN (SELECT id FROM area)
),
saved_slots AS (
    SELECT case_id, climac, area1_first_seen, area1_last_seen, unnest([1, 2, 3]) AS slot,
        unnest([area1_first_seen, area2_first_seen, area3_first_seen]) AS first_seen,
        unnest([area1_last_seen, area2_last_seen, area3_last_seen]) AS last_seen,
        unnest([area1_total, area2_total, area3_total]) AS total,
        unnest([area1_category, area2_category, area3_category]) AS category
    FROM wifi_main
),
next_case AS (
    SELECT greatest(0, (SELECT max(id) FROM odcase), (SELECT max(case_id) FROM wifi_main)) + 1
        AS case_id
)
