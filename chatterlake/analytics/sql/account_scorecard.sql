SELECT platform, username, total_posts, total_views, total_likes, total_comments,
    if(reached > 0, 100 * reactions / reached, 0) AS engagement_rate,
    count(sentiment_score) AS scored_comments,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count,
    round(avg(sentiment_score), 4) AS avg_sentiment_score
FROM (
    SELECT platform, username, count(*) AS total_posts, sum(view_count)::BIGINT AS total_views,
        sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
        sum(list_sum([0, like_count, comment_count, share_count])) AS reactions,
        if(platform = 'tiktok', sum(view_count), sum(author_followers)) AS reached
    FROM shown_posts GROUP BY platform, username
)
LEFT JOIN account_comments USING (platform, username)
GROUP BY ALL
