SELECT *, md5(platform || '-' || coalesce(post_id, '_null_')) AS post_key,
    md5(platform || '-' || coalesce(user_id, '_null_')) AS author_user_key
FROM (SELECT * FROM tiktok_post_versions UNION ALL BY NAME SELECT * FROM instagram_post_versions)
