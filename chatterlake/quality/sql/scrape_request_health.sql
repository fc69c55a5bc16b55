SELECT platform, endpoint, fetch_date, count(*) FILTER (attempt = 1) AS requested_pages, count(*) AS responses,
    count(*) FILTER (failed) AS failed_responses, count(*) FILTER (attempt = 1 AND lost) AS lost_pages,
    100 * lost_pages / requested_pages AS lost_pct
FROM (
    SELECT *, row_number() OVER page AS attempt, (min(fetched_at) OVER page)::DATE AS fetch_date,
        json_type(TRY_CAST(response_json AS JSON)) IS DISTINCT FROM if(endpoint = 'profile', 'OBJECT', 'ARRAY')
            AS failed,
        bool_and(failed) OVER page AS lost
    FROM api_responses
    WINDOW page AS (PARTITION BY scrape_id, platform, endpoint, post_ref, page_no)
)
GROUP BY platform, endpoint, fetch_date
