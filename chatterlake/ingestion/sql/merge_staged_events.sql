SELECT * FROM raw_social_events UNION ALL BY NAME SELECT * EXCLUDE (staged_id) FROM staged_inserts
