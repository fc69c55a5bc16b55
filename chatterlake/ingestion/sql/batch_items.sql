SELECT batch_id, platform, scraped_at, entity_type, unnest(items) AS item,
    generate_subscripts(items, 1)::INT - 1 AS item_no
FROM (
    SELECT *, unnest(['user', 'post', 'comment']) AS entity_type,
        unnest([[doc -> '$.user'], json_extract(doc, '$.posts[*]'), json_extract(doc, '$.comments[*]')]) AS items
    FROM batch_outcomes WHERE outcome = 'loadable'
)
