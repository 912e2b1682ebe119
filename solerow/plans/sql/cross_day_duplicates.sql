WITH key_days AS (
    SELECT event_uid, received_ts::DATE AS received_day, count(*) AS n FROM deliveries GROUP BY ALL
), flagged AS (
    SELECT *, received_day = min(received_day) OVER (PARTITION BY event_uid) AS is_new FROM key_days
)
SELECT received_day,
    sum(n)::BIGINT AS n_rows,
    sum(n - 1)::BIGINT AS n_same_day,
    count(*) FILTER (NOT is_new) AS n_seen_before,
    count(*) FILTER (is_new) AS n_new
FROM flagged
GROUP BY received_day
