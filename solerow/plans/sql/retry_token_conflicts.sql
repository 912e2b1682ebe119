WITH numbered AS (
    SELECT batch_id,
        dense_rank() OVER (ORDER BY sensor, metric, read_ts, reading, flags, place) AS row_no
    FROM batch_rows
), bags AS (
    SELECT batch_id, list(row_no ORDER BY row_no) AS bag FROM numbered GROUP BY batch_id
), attempts AS (
    SELECT producer_id, retry_token, bag,
        row_number() OVER (
            PARTITION BY producer_id, retry_token ORDER BY received_ts, batch_id
        ) = 1 AS is_loaded,
        row_number() OVER (
            PARTITION BY producer_id, retry_token, bag ORDER BY received_ts, batch_id
        ) = 1 AS is_new_content
    FROM bags JOIN insert_batches USING (batch_id)
    WHERE retry_token IS NOT NULL AND len(bag) = coalesce(declared_rows, len(bag))
)
SELECT producer_id, retry_token,
    count(*) AS n_batches,
    count(*) FILTER (is_new_content) AS n_contents,
    (sum(len(bag)) FILTER (is_new_content AND NOT is_loaded))::BIGINT AS n_rows_skipped
FROM attempts
GROUP BY producer_id, retry_token
HAVING n_contents > 1
