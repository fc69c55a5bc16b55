-- Without scored_at, the time of the run.
SELECT DISTINCT ON (comment_key) * EXCLUDE (comment_text, run_no),
    if(run_no = 2, length(comment_text), NULL)::INT AS text_length
FROM scoring_runs
WHERE run_no < 3
ORDER BY run_no DESC
