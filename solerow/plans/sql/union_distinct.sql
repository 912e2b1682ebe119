SELECT event_uid, user_id, tenant_id, record_key, event_type, event_ts, amount, props
FROM stored_events
UNION
SELECT event_uid, user_id, tenant_id, record_key, event_type, event_ts, amount, props
FROM deliveries
