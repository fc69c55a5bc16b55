SELECT post_key, ingested_at, (row_number() OVER history)::INT AS observation_no, view_count, like_count, comment_count,
    view_count - lag(view_count) OVER history AS views_gained,
    like_count - lag(like_count) OVER history AS likes_gained,
    comment_count - lag(comment_count) OVER history AS comments_gained,
    (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER history)) / 3600000000 AS hours_elapsed
FROM (
    SELECT DISTINCT ON (post_key, ingested_at) * FROM post_versions
    WHERE stored OR staged_id IS NOT NULL
    ORDER BY stored DESC, event_id DESC, staged_id
)
WINDOW history AS (PARTITION BY post_key ORDER BY ingested_at)
