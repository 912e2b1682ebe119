SELECT date_trunc('hour', event_ts) AS hour_start,
    event_type,
    count(*) AS n_events,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
FROM (SELECT DISTINCT event_uid, event_ts, event_type, amount FROM deliveries)
WHERE event_ts IS NOT NULL
GROUP BY hour_start, event_type
