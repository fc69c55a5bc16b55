SELECT *,
    md5(platform || '-' || coalesce(comment_id, '_null_')) AS comment_key,
    md5(platform || '-' || coalesce(post_id, '_null_')) AS post_key,
    md5(platform || '-' || coalesce(user_id, '_null_')) AS commenter_user_key,
    md5(platform || '-' || nullif(nullif(coalesce(parent_reply_id, parent_comment_id), ''), '0')) AS parent_key
FROM (SELECT * FROM tiktok_comment_versions UNION ALL BY NAME SELECT * FROM instagram_comment_versions)
