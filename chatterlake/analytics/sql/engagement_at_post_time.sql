SELECT DISTINCT ON (post_key) post_key, platform, created_at, observed_at, followers AS followers_at_post,
    if(followers > 0, 100 * list_sum([0, like_count, comment_count]) / followers, 0) AS follower_engagement_rate
FROM current_posts LEFT JOIN follower_readings USING (platform, user_id)
WHERE created_at IS NOT NULL
ORDER BY observed_at > created_at, abs(epoch_us(observed_at) - epoch_us(created_at))
