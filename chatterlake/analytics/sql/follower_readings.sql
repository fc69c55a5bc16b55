SELECT platform, user_id, ingested_at AS observed_at, max(author_followers) AS followers
FROM post_versions
WHERE stored AND user_id IS NOT NULL AND author_followers IS NOT NULL
GROUP BY ALL
