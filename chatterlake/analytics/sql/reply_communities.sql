WITH RECURSIVE replies AS (
    SELECT c.platform, c.commenter_user_key AS user_key, parent.commenter_user_key AS partner
    FROM current_comments c JOIN current_comments parent ON parent.comment_key = c.parent_key
    WHERE c.user_id <> parent.user_id
), mutual AS (
    SELECT * FROM replies INTERSECT SELECT platform, partner, user_key FROM replies
), reached (user_key, origin) AS (
    SELECT user_key, user_key FROM mutual GROUP BY user_key HAVING user_key < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN mutual USING (user_key) WHERE origin < partner
)
SELECT user_key, platform, partner_count, community_key, count(*) OVER (PARTITION BY community_key) AS community_size
FROM (SELECT user_key, platform, count(*) AS partner_count FROM mutual GROUP BY ALL)
JOIN (SELECT user_key, min(origin) AS community_key FROM reached GROUP BY ALL) USING (user_key)
