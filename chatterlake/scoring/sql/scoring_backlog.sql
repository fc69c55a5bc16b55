SELECT platform, scored_comments, high_water_mark,
    count(*) FILTER (ingested_at > high_water_mark) AS due_comments,
    coalesce(sum(length(comment_text)) FILTER (ingested_at > high_water_mark), 0)::BIGINT AS due_characters,
    count(*) FILTER (ingested_at <= high_water_mark) AS late_comments,
    coalesce(sum(length(comment_text)) FILTER (ingested_at <= high_water_mark), 0)::BIGINT AS late_characters
FROM (
    SELECT platform, count(comment_key) AS scored_comments,
        coalesce(max(ingested_at), TIMESTAMP '1970-01-01') AS high_water_mark
    FROM (VALUES ('tiktok'), ('instagram')) AS platforms (platform)
    LEFT JOIN int_comments_sentiment USING (platform)
    GROUP BY platform
)
LEFT JOIN (
    SELECT * FROM merged_rated_comments ANTI JOIN int_comments_sentiment USING (comment_key)
    WHERE sentiment_score IS NOT NULL
) USING (platform)
GROUP BY platform, scored_comments, high_water_mark
