WITH firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
), actions AS (
    SELECT *, dense_rank() OVER (ORDER BY tenant_id, user_id, event_type, record_key, amount) AS act
    FROM firsts
), flagged AS (
    SELECT *, (event_ts <= lag(event_ts) OVER sequence + INTERVAL 5 SECOND) IS NOT TRUE AS opens
    FROM actions
    WINDOW sequence AS (PARTITION BY act ORDER BY event_ts, delivery_id)
), bursts AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY act ORDER BY event_ts, delivery_id) AS burst
    FROM flagged
)
SELECT delivery_id, event_uid, event_ts,
    max(event_ts) OVER (PARTITION BY act, burst) AS last_ts,
    count(*) OVER (PARTITION BY act, burst) AS n_events
FROM bursts
QUALIFY opens
