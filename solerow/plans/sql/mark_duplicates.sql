SELECT *,
    first_value(delivery_id) OVER arrival AS survivor_id,
    row_number() OVER arrival > 1 AS is_duplicate
FROM deliveries
WINDOW arrival AS (PARTITION BY event_uid ORDER BY received_ts, delivery_id)
