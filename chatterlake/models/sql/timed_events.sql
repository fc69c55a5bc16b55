-- Posts and comments with their time of writing, if it lies in the years 1 to 9999.
SELECT *, CASE WHEN seconds BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(seconds * 1000000) END
    AS created_at
FROM (
    SELECT *,
        TRY_CAST(CASE platform || ' ' || entity_type
            WHEN 'tiktok post' THEN doc ->> '$.createTime'
            WHEN 'tiktok comment' THEN doc ->> '$.create_time'
            WHEN 'instagram post' THEN doc ->> '$.date'
            WHEN 'instagram comment' THEN doc ->> '$.created_at'
        END AS BIGINT) AS seconds
    FROM event_versions
)
