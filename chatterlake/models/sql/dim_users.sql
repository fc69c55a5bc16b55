SELECT DISTINCT ON (user_key) * EXCLUDE (event_id)
FROM user_sightings
ORDER BY author_followers IS NULL, author_total_posts IS NULL, author_is_verified IS NULL, last_seen_at DESC,
    event_id DESC
