SELECT *, 100 * metric_value / nullif(sum(metric_value) OVER platforms, 0) AS share_pct,
    if(metric = 'engagement', avg(metric_value) OVER platforms, sum(metric_value) OVER platforms) AS overall_value
FROM (
    SELECT metric, platform, if(platform = 'tiktok', 'Tiktok', 'Instagram') AS platform_label,
        if(metric = 'engagement', avg(value), coalesce(sum(value), 0)) AS metric_value
    FROM post_metrics GROUP BY metric, platform
)
WINDOW platforms AS (PARTITION BY metric)
