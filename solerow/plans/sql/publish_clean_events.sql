WITH RECURSIVE redirects AS (
    SELECT from_user_id, to_user_id FROM user_merges
    WHERE from_user_id <> to_user_id
    QUALIFY row_number() OVER (PARTITION BY from_user_id ORDER BY merged_ts DESC, merge_id DESC) = 1
), reached AS (
    SELECT from_user_id AS user_id, to_user_id AS target FROM redirects
    UNION
    SELECT user_id, to_user_id FROM reached JOIN redirects ON target = from_user_id
), walks AS (
    SELECT user_id, max(target) FILTER (from_user_id IS NULL) AS survivor_id
    FROM reached LEFT JOIN redirects ON target = from_user_id
    GROUP BY user_id
), feed AS (
    SELECT deliveries.*, coalesce(survivor_id, deliveries.user_id) AS final_user_id
    FROM deliveries LEFT JOIN walks USING (user_id)
), firsts AS (
    SELECT * FROM feed WHERE event_uid IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
), judged AS (
    SELECT delivery_id, CASE
        WHEN event_ts <= lag(event_ts) OVER actions + INTERVAL 5 SECONDS THEN 'double_submit'
        WHEN event_uid IN (SELECT event_uid FROM stored_events) THEN 'already_stored'
        ELSE 'added'
    END AS fate
    FROM firsts
    WINDOW actions AS (
        PARTITION BY tenant_id, final_user_id, event_type, record_key, amount
        ORDER BY event_ts, delivery_id
    )
)
SELECT delivery_id, final_user_id,
    coalesce(fate, if(event_uid IS NULL OR event_ts IS NULL, 'quarantined', 'redelivered')) AS fate
FROM feed LEFT JOIN judged USING (delivery_id)
