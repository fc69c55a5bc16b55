WITH tagged AS (
    SELECT *, unnest(list_distinct(list_transform(
        post_description.regexp_replace('(https?://|www\.)[^\t-\r\x{85}\p{Z}]+', ' ', 'g')
            .regexp_extract_all('#([\p{L}\p{N}_]+)', 1),
        lambda tag: lower(tag)))) AS hashtag
    FROM shown_posts
)
SELECT * FROM (
    SELECT platform, hashtag, count(*) AS post_count, count(DISTINCT username) AS account_count,
        sum(like_count)::BIGINT AS total_likes, avg(engagement_rate) AS avg_engagement_rate
    FROM tagged GROUP BY ALL
) JOIN (
    SELECT platform, hashtag, count(sentiment_score) AS scored_comments,
        round(avg(sentiment_score), 4) AS avg_sentiment_score
    FROM tagged LEFT JOIN dashboard_comments USING (post_key, platform) GROUP BY ALL
) USING (platform, hashtag)
