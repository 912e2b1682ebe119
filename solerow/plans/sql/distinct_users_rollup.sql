SELECT ['tenant_day', 'tenant', 'day', 'all'][grouping(tenant_id, received_day) + 1] AS grain,
    tenant_id,
    received_day,
    count(DISTINCT [user_id]) AS n_users,
    count(DISTINCT [event_uid]) AS n_events
FROM (SELECT *, received_ts::DATE AS received_day FROM deliveries)
GROUP BY CUBE (tenant_id, received_day)
HAVING count(*) > 0
