-- The ping that each row of messages(message_id, ping_id, body) gives.
SELECT message_id, ping_id, document IS NOT NULL AS readable,
    CASE WHEN json_type(document, 'CLIMAC') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN document ->> 'CLIMAC' END AS climac,
    try_cast(document ->> 'WINDOW_START' AS DOUBLE) AS time,
    coalesce(climac IS NOT NULL AND time > 0 AND time < 4102444800, false) AS usable,
    CASE WHEN usable THEN make_timestamp(round(time * 1e6)::BIGINT) END AS seen_at,
    document ->> 'POSITION' AS position_text,
    {{point}}
FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS document FROM messages)
