WITH flagged AS (
    SELECT batch_id, count(*) AS n,
        batch_id > min(batch_id) OVER (PARTITION BY sensor, metric, read_ts, reading, flags, place)
            AS seen
    FROM batch_rows
    GROUP BY batch_id, sensor, metric, read_ts, reading, flags, place
)
SELECT batch_id,
    sum(n)::BIGINT AS n_rows,
    count(*) AS n_distinct,
    count(*) FILTER (seen) AS n_seen,
    CASE n_seen WHEN 0 THEN 'new' WHEN n_distinct THEN 'covered' ELSE 'overlap' END AS verdict
FROM flagged
GROUP BY batch_id
