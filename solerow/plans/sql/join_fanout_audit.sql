WITH feed AS (
    SELECT tenant_id, record_key, count(*) AS n_deliveries, coalesce(sum(amount), 0) AS amount
    FROM deliveries
    GROUP BY ALL
), logged AS (
    SELECT tenant_id, record_key, count(*) AS n_log_rows FROM record_log GROUP BY ALL
)
SELECT feed.tenant_id, feed.record_key, n_deliveries, n_log_rows,
    n_deliveries * n_log_rows AS n_pairs,
    (amount * (n_log_rows - 1))::DECIMAL(38, 2) AS excess_amount
FROM feed JOIN logged
    ON feed.tenant_id IS NOT DISTINCT FROM logged.tenant_id
    AND feed.record_key IS NOT DISTINCT FROM logged.record_key
WHERE n_log_rows > 1
