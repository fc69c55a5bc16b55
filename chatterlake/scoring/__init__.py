"""Comment sentiment: pluggable scorers and a score table that avoids scoring the same comment twice."""
