SELECT ping_id, message_id, climac, seen_at, x, y, n_versions FROM ({{newest_documents}})
