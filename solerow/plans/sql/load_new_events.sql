SELECT event_uid, user_id, tenant_id, record_key, event_type, event_ts, amount, props
FROM deliveries
ANTI JOIN stored_events ON deliveries.event_uid IS NOT DISTINCT FROM stored_events.event_uid
QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts DESC, delivery_id DESC) = 1
