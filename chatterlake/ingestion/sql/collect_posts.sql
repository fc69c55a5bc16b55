-- Without the payload.
SELECT scrape_id, platform, item_no AS post_no, target_account, item ->> '$.id' AS post_id,
    item ->> '$.shortcode' AS shortcode, TRY_CAST(profile ->> '$.edge_followed_by.count' AS BIGINT) AS profile_followers
FROM page_items
LEFT JOIN (
    SELECT scrape_id, platform, arg_max(TRY_CAST(response_json AS JSON), response_id) AS profile
    FROM api_responses
    WHERE platform = 'instagram' AND endpoint = 'profile' AND json_type(TRY_CAST(response_json AS JSON)) = 'OBJECT'
    GROUP BY ALL
) USING (scrape_id, platform)
WHERE endpoint = 'posts' AND item_no <= 10 AND (platform = 'tiktok' OR profile IS NOT NULL)
