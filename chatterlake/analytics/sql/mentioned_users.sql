SELECT platform, handle,
    (SELECT min(user_key) FROM dim_users u WHERE u.platform = m.platform AND lower(username) = handle) AS user_key,
    count(*) AS comment_count, count(DISTINCT user_id) AS commenter_count,
    count(*) FILTER (sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (sentiment_label = 'negative') AS negative_count
FROM (
    SELECT *, unnest(list_distinct(list_transform(
        regexp_extract_all(comment_text, '\B@([A-Za-z0-9_.]+)', 1), lambda name: rtrim(lower(name), '.')))) AS handle
    FROM rated_comments
) m
WHERE handle <> ''
GROUP BY platform, handle
