WITH numbered AS (
    SELECT batch_id,
        dense_rank() OVER (ORDER BY sensor, metric, read_ts, reading, flags, place) AS row_no
    FROM batch_rows
), bags AS (
    SELECT batch_id, list(row_no ORDER BY row_no) AS bag FROM numbered GROUP BY batch_id
)
SELECT batch_id,
    lag(batch_id) OVER sends AS previous_id,
    (received_ts <= lag(received_ts) OVER sends + INTERVAL 10 MINUTE) IS TRUE AS is_retry
FROM bags JOIN insert_batches USING (batch_id)
WINDOW sends AS (PARTITION BY producer_id, bag ORDER BY received_ts, batch_id)
