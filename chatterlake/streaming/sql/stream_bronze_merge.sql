SELECT * EXCLUDE (staged_id) FROM staged_inserts
