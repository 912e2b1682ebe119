SELECT * FROM deliveries
WINDOW sequence AS (PARTITION BY user_id ORDER BY event_ts NULLS LAST, delivery_id)
QUALIFY row_number() OVER sequence = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER sequence
