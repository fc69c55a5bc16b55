-- Without scored_at, the time of the run.
SELECT comment_key, platform, comment_text, created_at, ingested_at, sentiment_score, sentiment_label,
    sentiment_strength
FROM merged_rated_comments ANTI JOIN scoring_runs USING (comment_key)
WHERE sentiment_score IS NOT NULL
