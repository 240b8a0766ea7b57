min(seen_at) AS first_seen, max(seen_at) AS last_seen,
round_even(count(*) / 2, 0)::BIGINT AS total, {{category}} AS category
