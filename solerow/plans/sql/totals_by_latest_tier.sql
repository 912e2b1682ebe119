WITH firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
), tiers AS (
    SELECT tenant_id, first(tier ORDER BY load_no DESC) AS tier FROM tenant_loads GROUP BY tenant_id
)
SELECT tier,
    count(DISTINCT tenant_id) AS n_tenants,
    count(*) AS n_events,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
FROM firsts LEFT JOIN tiers USING (tenant_id)
GROUP BY tier
