SELECT * EXCLUDE (event_id, platform, stored, merged, loaded) FROM tiktok_comment_versions WHERE stored
