SELECT * FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY event_ts DESC NULLS LAST, delivery_id DESC
) = 1
