-- The sentiment summary before and after merging the staged events.
SELECT after_merge, post_key, platform, created_at::DATE AS comment_date,
    count(*) AS total_comments,
    count(sentiment_score) AS scored_comments,
    total_comments - scored_comments AS pending_score_count,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count,
    (20000 * positive_count + scored_comments) // nullif(2 * scored_comments, 0) / 100 AS positive_pct,
    (20000 * neutral_count + scored_comments) // nullif(2 * scored_comments, 0) / 100 AS neutral_pct,
    (20000 * negative_count + scored_comments) // nullif(2 * scored_comments, 0) / 100 AS negative_pct,
    round(avg(sentiment_score), 4) AS avg_sentiment_score,
    round(sum(sentiment_score * coalesce(comment_like_count, 0)) / nullif(sum(comment_like_count), 0), 4)
        AS like_weighted_sentiment_score,
    count(*) FILTER (sentiment_strength = 'strong') AS strong_sentiment_count,
    count(*) FILTER (sentiment_strength = 'moderate') AS moderate_sentiment_count,
    count(*) FILTER (sentiment_strength = 'weak') AS weak_sentiment_count,
    sum(comment_like_count)::BIGINT AS total_comment_likes,
    sum(reply_count)::BIGINT AS total_replies,
    CASE greatest(positive_count, neutral_count, negative_count)
        WHEN 0 THEN 'unscored' WHEN positive_count THEN 'positive' WHEN neutral_count THEN 'neutral' ELSE 'negative'
    END AS dominant_sentiment
FROM (SELECT false AS after_merge, * FROM rated_comments UNION ALL SELECT true, * FROM merged_rated_comments)
GROUP BY after_merge, post_key, platform, comment_date
