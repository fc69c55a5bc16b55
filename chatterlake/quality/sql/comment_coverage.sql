SELECT post_key, platform, bool_or(p.event_id IS NOT NULL) AS post_known, any_value(comment_count) AS reported_comments,
    count(comment_key) AS collected_comments,
    if(reported_comments > 0, 100 * collected_comments / reported_comments, NULL) AS coverage_pct,
    floor(max(epoch_us(c.ingested_at) - epoch_us(c.created_at)) / 1000000)::BIGINT AS max_lag_seconds
FROM current_posts p FULL JOIN current_comments c USING (post_key, platform)
GROUP BY post_key, platform
