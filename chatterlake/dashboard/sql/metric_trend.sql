SELECT metric, date_day, platform, coalesce(sum(value), 0) AS metric_value, count(*) AS post_count,
    first(post_key ORDER BY value DESC, post_key) FILTER (value IS NOT NULL) AS top_post_key,
    coalesce(first(concat(left(post_description, 60), '…') ORDER BY value DESC, post_key) FILTER (value IS NOT NULL),
        '—')
        AS top_post
FROM post_metrics
GROUP BY metric, date_day, platform
