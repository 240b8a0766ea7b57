WITH RECURSIVE members(hour, message_id, path, content) AS (
    SELECT date_trunc('hour', sent_at), message_id, '',
        -- DuckDB's parser also takes bare NaN, Infinity and trailing commas, which are not JSON.
        CASE WHEN NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) THEN try(json(body)) END
    FROM (SELECT DISTINCT message_id, sent_at, body FROM ping_feed)
    UNION ALL
    SELECT hour, message_id, members.path || '/' || replace(replace(key, '~', '~0'), '/', '~1'),
        arg_max(coalesce(value, 'null'), id)
    FROM members, json_each(content)
    WHERE json_type(content) = 'OBJECT'
    GROUP BY ALL
)
SELECT hour, path,
    CASE coalesce(json_type(content), '')
        WHEN '' THEN 'unreadable' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS value_type,
    count(*) AS n_messages, min(message_id) AS first_message_id
FROM members GROUP BY ALL
