SELECT * EXCLUDE (event_id, platform, stored, merged, loaded) FROM instagram_comment_versions WHERE stored
