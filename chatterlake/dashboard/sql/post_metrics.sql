SELECT *, unnest(['likes', 'views', 'comments', 'engagement']) AS metric,
    unnest([like_count, view_count, comment_count, engagement_rate]) AS value
FROM shown_posts
