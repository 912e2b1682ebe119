WITH RECURSIVE redirects AS (
    SELECT from_user_id, to_user_id FROM user_merges
    WHERE from_user_id <> to_user_id
    QUALIFY row_number() OVER (PARTITION BY from_user_id ORDER BY merged_ts DESC, merge_id DESC) = 1
), reached AS (
    SELECT from_user_id AS user_id, to_user_id AS target FROM redirects
    UNION
    SELECT user_id, to_user_id FROM reached JOIN redirects ON target = from_user_id
), walks AS (
    SELECT user_id, max(target) FILTER (from_user_id IS NULL) AS survivor_id, count(*) AS n_steps
    FROM reached LEFT JOIN redirects ON target = from_user_id
    GROUP BY user_id
), firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
)
SELECT delivery_id, event_uid,
    firsts.user_id AS original_user_id,
    coalesce(survivor_id, firsts.user_id) AS user_id
FROM firsts LEFT JOIN walks ON firsts.user_id = walks.user_id
