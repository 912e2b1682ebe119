WITH stored AS (
    SELECT event_uid, count(*) AS n FROM stored_events GROUP BY ALL
), feed AS (
    SELECT event_uid, count(*) AS n FROM deliveries GROUP BY ALL
), undelivered AS (
    SELECT event_uid, event_ts, tenant_id, user_id, event_type, record_key, amount, props
    FROM stored_events
    EXCEPT
    SELECT event_uid, event_ts, tenant_id, user_id, event_type, record_key, amount, props
    FROM deliveries
), judged AS (
    SELECT coalesce(stored.event_uid, feed.event_uid) AS event_uid,
        coalesce(stored.n, 0) AS n_stored,
        coalesce(feed.n, 0) AS n_feed,
        CASE
            WHEN stored.n IS NULL THEN 'only_feed'
            WHEN feed.n IS NULL THEN 'only_stored'
            WHEN EXISTS (
                FROM undelivered WHERE undelivered.event_uid IS NOT DISTINCT FROM stored.event_uid
            ) THEN 'conflict'
            WHEN stored.n > 1 THEN 'stored_twice'
        END AS verdict
    FROM stored FULL JOIN feed ON stored.event_uid IS NOT DISTINCT FROM feed.event_uid
)
SELECT * FROM judged WHERE verdict IS NOT NULL
