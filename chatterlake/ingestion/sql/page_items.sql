-- The elements of the last readable response for each page, numbered through the pages of a listing.
SELECT *, row_number() OVER (PARTITION BY scrape_id, platform, endpoint, listing ORDER BY page_no, place)::INT
    AS item_no
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT DISTINCT ON (scrape_id, platform, endpoint, listing, page_no) *,
            if(endpoint = 'comments', post_ref, NULL) AS listing,
            json_extract(TRY_CAST(response_json AS JSON), '$[*]') AS items
        FROM api_responses
        WHERE platform IN ('tiktok', 'instagram') AND json_type(TRY_CAST(response_json AS JSON)) = 'ARRAY'
        ORDER BY response_id DESC
    )
)
