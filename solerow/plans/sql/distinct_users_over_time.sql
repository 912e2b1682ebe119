WITH days AS (
    SELECT unnest(generate_series(min(received_ts)::DATE, max(received_ts)::DATE, INTERVAL 1 DAY))
        ::DATE AS received_day
    FROM deliveries
), active AS (
    SELECT DISTINCT [user_id] AS person, received_ts::DATE AS active_day FROM deliveries
)
SELECT received_day,
    count(DISTINCT person) FILTER (active_day = received_day) AS n_day,
    count(DISTINCT person) FILTER (active_day > received_day - 7) AS n_week,
    count(DISTINCT person) AS n_so_far,
    n_so_far - count(DISTINCT person) FILTER (active_day < received_day) AS n_new
FROM days JOIN active ON active_day <= received_day
GROUP BY received_day
