WITH firsts AS (
    SELECT event_uid, user_id, tenant_id, record_key, event_type, event_ts, amount, props
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
), copies AS (
    SELECT * EXCLUDE (stored),
        count(*) FILTER (stored) AS in_table,
        count(*) FILTER (NOT stored) AS in_feed
    FROM (SELECT *, true AS stored FROM stored_events UNION ALL SELECT *, false FROM firsts)
    GROUP BY ALL
), marked AS (
    SELECT *, EXISTS (FROM firsts WHERE event_uid IS NOT DISTINCT FROM copies.event_uid) AS fed
    FROM copies
)
SELECT tenant_id,
    event_ts::DATE AS event_day,
    sum(in_table)::BIGINT AS n_stored,
    sum(in_feed)::BIGINT AS n_expected,
    sum(if(fed, 0, in_table))::BIGINT AS n_unfed,
    CASE
        WHEN n_expected = 0 OR n_unfed > 0 THEN 'not_in_feed'
        WHEN n_stored = 0 THEN 'not_loaded'
        ELSE 'differs'
    END AS verdict
FROM marked
GROUP BY tenant_id, event_day
HAVING bool_or(in_table <> in_feed)
