WITH loaded AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY event_uid
        ORDER BY received_ts >= '2024-01-16', received_ts DESC, delivery_id DESC
    ) = 1
)
SELECT tenant_id,
    event_ts::DATE AS event_day,
    count(*) AS n_events,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
FROM loaded
GROUP BY tenant_id, event_day
