SELECT 'platform' AS option_kind, platform AS option_value, row_number() OVER (ORDER BY platform) AS option_no,
    NULL::DATE AS start_date, NULL::DATE AS end_date
FROM dashboard_posts GROUP BY platform
UNION ALL
SELECT 'account', username, row_number() OVER (ORDER BY username), NULL, NULL FROM shown_posts GROUP BY username
UNION ALL
SELECT 'date_preset', unnest(['All Time', 'Year to Date', 'Last 30 Days']), unnest([1, 2, 3]),
    unnest([min(date_day), make_date(year(max(date_day)), 1, 1), max(date_day) - 30]), max(date_day)
FROM dashboard_posts HAVING count(*) > 0
