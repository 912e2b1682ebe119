WITH usable AS (
    SELECT *, CASE WHEN event_ts <= received_ts THEN event_ts END AS usable_ts FROM deliveries
), measured AS (
    SELECT
        row_number() OVER arrival > 1 AS is_repeat,
        epoch_us(received_ts) - epoch_us(first_value(received_ts) OVER arrival) AS lag_us,
        epoch_us(max(usable_ts) OVER earlier) - epoch_us(usable_ts) AS behind_us
    FROM usable
    WINDOW arrival AS (PARTITION BY event_uid ORDER BY received_ts, delivery_id),
        earlier AS (
            ORDER BY epoch_us(received_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
), delays AS (
    SELECT delay_minutes, delay_minutes::BIGINT * 60000000 AS delay_us
    FROM unnest([1, 10, 60, 1440, 10080, 44640]) AS candidates(delay_minutes)
)
SELECT delay_minutes,
    (SELECT count(*) FROM measured WHERE is_repeat AND lag_us <= delay_us) AS n_caught,
    (SELECT count(*) FROM measured WHERE is_repeat AND lag_us > delay_us) AS n_missed,
    (SELECT count(*) FROM measured WHERE NOT is_repeat AND behind_us >= delay_us) AS n_late
FROM delays
