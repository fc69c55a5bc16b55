SELECT * EXCLUDE (staged_id, stored, merged, loaded) FROM instagram_post_versions WHERE stored
