SELECT ['both', 'type', 'paid', 'total'][grouping(post_type, is_paid_partnership) + 1] AS group_level, post_type,
    is_paid_partnership, count(*) AS post_count, sum(like_count)::BIGINT AS total_likes,
    sum(comment_count)::BIGINT AS total_comments, avg(engagement_rate) AS avg_engagement_rate
FROM shown_posts
WHERE platform = 'instagram'
GROUP BY CUBE (post_type, is_paid_partnership)
HAVING count(*) > 0
