-- Without scored_at, the time of the run.
SELECT DISTINCT ON (comment_key) * FROM scoring_runs ORDER BY run_no DESC
