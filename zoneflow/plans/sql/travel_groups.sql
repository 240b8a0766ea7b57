WITH RECURSIVE links AS (
    SELECT unnest([climac_a, climac_b]) AS member, unnest([climac_b, climac_a]) AS companion
    FROM companions
),
linked AS (
    SELECT DISTINCT climac, climac AS member FROM fixes
    UNION
    SELECT climac, companion FROM linked JOIN links USING (member)
)
SELECT climac, min(member) AS group_id, count(*) AS group_size FROM linked GROUP BY climac
