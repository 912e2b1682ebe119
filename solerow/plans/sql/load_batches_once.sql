WITH numbered AS (
    SELECT batch_id,
        dense_rank() OVER (ORDER BY sensor, metric, read_ts, reading, flags, place) AS row_no
    FROM batch_rows
), bags AS (
    SELECT batch_id, list(row_no ORDER BY row_no) AS bag FROM numbered GROUP BY batch_id
)
SELECT * FROM batch_rows WHERE batch_id IN (SELECT min(batch_id) FROM bags GROUP BY bag)
