WITH firsts AS (
    SELECT tenant_id, event_ts::DATE AS event_day, amount,
        count(*) OVER (PARTITION BY event_uid) AS n_copies,
        sum(amount) OVER (PARTITION BY event_uid) AS amount_of_copies
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
)
SELECT tenant_id, event_day,
    count(*) AS n_events,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total,
    sum(n_copies)::BIGINT AS n_deliveries,
    coalesce(sum(amount_of_copies), 0)::DECIMAL(22, 2) AS raw_amount
FROM firsts
GROUP BY tenant_id, event_day
