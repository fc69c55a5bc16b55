-- Without the payload.
SELECT scrape_id, platform, post_no, item_no AS comment_no, post_ref,
    if(platform = 'tiktok', item ->> '$.cid', item ->> '$.id') AS comment_id
FROM (SELECT *, if(platform = 'tiktok', post_id, shortcode) AS post_ref FROM collect_posts)
JOIN page_items USING (scrape_id, platform, post_ref)
WHERE endpoint = 'comments' AND item_no <= 10 AND post_ref <> ''
