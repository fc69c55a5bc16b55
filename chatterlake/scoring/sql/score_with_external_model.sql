-- Which comments get a score.
SELECT comment_key, platform, comment_text, created_at, ingested_at
FROM current_comments
WHERE trim(comment_text, ' ') <> ''
