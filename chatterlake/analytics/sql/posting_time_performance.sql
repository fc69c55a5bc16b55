SELECT platform, isodow(posted_at)::INT AS iso_weekday, hour(posted_at)::INT AS hour_of_day, count(*) AS post_count,
    avg(like_count) AS avg_likes, avg(engagement_rate) AS avg_engagement_rate,
    median(engagement_rate) AS median_engagement_rate
FROM shown_posts
GROUP BY ALL
