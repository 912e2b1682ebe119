WITH judged AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_uid
        ORDER BY event_ts, tenant_id, user_id, event_type, record_key, amount, props
    ) = 1 AS kept
    FROM stored_events
)
SELECT event_uid, user_id, tenant_id, record_key, event_type, event_ts, amount, props,
    count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (NOT kept) AS n_removed
FROM judged
GROUP BY ALL
