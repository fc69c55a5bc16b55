SELECT * EXCLUDE (after_merge) FROM summary_states WHERE NOT after_merge
