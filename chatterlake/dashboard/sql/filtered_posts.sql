SELECT filter_id, post_key, platform, username, date_day, engagement_rate
FROM (SELECT *, max(date_day) OVER () AS last_day FROM dashboard_posts)
JOIN dashboard_filters
    ON (platforms IS NULL OR list_contains(platforms, platform))
        AND (accounts IS NULL OR list_contains(accounts, username))
WHERE username IS NOT NULL AND CASE date_preset
    WHEN 'All Time' THEN true
    WHEN 'Year to Date' THEN year(date_day) = year(last_day)
    WHEN 'Last 30 Days' THEN last_day - date_day <= 30
    ELSE date_day BETWEEN coalesce(start_date, date_day) AND coalesce(end_date, date_day)
END
