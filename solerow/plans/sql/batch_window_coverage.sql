WITH numbered AS (
    SELECT batch_id,
        dense_rank() OVER (ORDER BY sensor, metric, read_ts, reading, flags, place) AS row_no
    FROM batch_rows
), bags AS (
    SELECT batch_id, list(row_no ORDER BY row_no) AS bag FROM numbered GROUP BY batch_id
), attempts AS (
    SELECT *, row_number() OVER (PARTITION BY producer_id ORDER BY received_ts, batch_id) AS place
    FROM bags JOIN insert_batches USING (batch_id)
), repeats AS (
    SELECT place - lag(place) OVER (PARTITION BY producer_id, bag ORDER BY place) AS distance
    FROM attempts
)
SELECT window_size,
    (SELECT count(*) FROM repeats WHERE distance <= window_size) AS n_caught,
    (SELECT count(*) FROM repeats WHERE distance > window_size) AS n_missed
FROM unnest([1, 10, 100, 1000]) AS candidates(window_size)
