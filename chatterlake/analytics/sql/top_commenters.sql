SELECT a.platform, a.username,
    row_number() OVER (PARTITION BY a.platform, a.username ORDER BY comment_count DESC, total_likes DESC, user_key)::INT
        AS commenter_rank,
    commenter_user_key, u.username AS commenter_name, comment_count, post_count, total_likes, positive_count,
    negative_count
FROM (
    SELECT platform, username, commenter_user_key, count(*) AS comment_count, count(DISTINCT post_key) AS post_count,
        coalesce(sum(comment_like_count), 0)::BIGINT AS total_likes,
        count(*) FILTER (sentiment_label = 'positive') AS positive_count,
        count(*) FILTER (sentiment_label = 'negative') AS negative_count
    FROM audience_comments GROUP BY ALL
) a
JOIN dim_users u ON user_key = commenter_user_key
QUALIFY commenter_rank <= 10
