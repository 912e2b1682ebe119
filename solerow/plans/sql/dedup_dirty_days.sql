WITH copies AS (
    SELECT *, count(*) AS n FROM stored_events GROUP BY ALL
)
SELECT event_ts::DATE AS event_day,
    sum(n)::BIGINT AS n_before,
    sum(n - 1)::BIGINT AS n_removed,
    count(*) AS n_after,
    max(n) > 1 AS rewritten
FROM copies
GROUP BY event_day
