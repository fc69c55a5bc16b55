SELECT user_key, (row_number() OVER history)::INT AS version_no, platform, username, last_seen_at AS valid_from,
    lead(last_seen_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM (
        SELECT DISTINCT ON (user_key, last_seen_at) * FROM user_sightings
        WHERE native_user_id IS NOT NULL AND username <> '' ORDER BY event_id DESC
    )
    QUALIFY username IS DISTINCT FROM lag(username) OVER (PARTITION BY user_key ORDER BY last_seen_at)
)
WINDOW history AS (PARTITION BY user_key ORDER BY last_seen_at)
