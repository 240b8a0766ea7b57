-- The newest usable version of each document in the feed.
WITH messages AS (SELECT DISTINCT * FROM ping_feed)
SELECT *, count(*) OVER (PARTITION BY ping_id) AS n_versions FROM ({{documents}}) WHERE usable
QUALIFY message_id = max(message_id) OVER (PARTITION BY ping_id)
