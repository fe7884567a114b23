WITH RECURSIVE uses AS (
    SELECT id AS user_id,
           'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS link
    FROM shop_users WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT user_id, 'address ' || ip_address AS link FROM web_events
        WHERE ip_address <> '' AND user_id IN (SELECT id FROM shop_users)
    )
    QUALIFY count(*) OVER (PARTITION BY link) <= 10
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM uses a JOIN uses b USING (link)
), reached AS (
    SELECT id AS user_id, id AS member FROM shop_users
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
