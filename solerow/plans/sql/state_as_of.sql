SELECT as_of, tenant_id, record_key, change_id, ver, status, amount
FROM generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-29', INTERVAL 7 DAY) AS weeks(as_of)
JOIN record_log ON logged_ts < as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
) = 1 AND deleted IS NOT TRUE
