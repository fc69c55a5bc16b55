-- Without the influence itself.
SELECT user_key, platform, count(*) FILTER (incoming) AS links_in, count(*) FILTER (NOT incoming) AS links_out
FROM (SELECT platform, unnest([source, target]) AS user_key, unnest([false, true]) AS incoming FROM attention_links)
GROUP BY user_key, platform
