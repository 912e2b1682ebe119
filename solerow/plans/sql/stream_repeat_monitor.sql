WITH flagged AS (
    SELECT date_trunc('hour', received_ts) AS hour_start,
        row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) > 1
            AS is_repeat
    FROM deliveries
)
SELECT hour_start,
    count(*) AS n_deliveries,
    count(*) FILTER (is_repeat) AS n_repeats,
    10 * n_repeats > 3 * n_deliveries AS is_storm
FROM flagged
GROUP BY hour_start
