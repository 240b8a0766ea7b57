WITH newest AS ({{newest_documents}})
SELECT ping_id, climac, seen_at, x, y FROM newest
UNION ALL
SELECT ping_id, climac, seen_at, x, y FROM usable ANTI JOIN newest USING (ping_id)
