SELECT * EXCLUDE (staged_id, stored, merged, loaded) FROM tiktok_post_versions WHERE stored
