-- Without scored_at, the time of the run.
SELECT comment_key, platform, comment_text, created_at, ingested_at, sentiment_score, sentiment_label,
    sentiment_strength
FROM rated_comments
WHERE sentiment_score IS NOT NULL
