WITH ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY ver NULLS FIRST, change_id) AS newness,
        {'status': status, 'amount': amount, 'live': deleted IS NOT TRUE} AS state
    FROM (SELECT DISTINCT * FROM record_log)
), accepted AS (
    SELECT * FROM ranked
    QUALIFY newness = max(newness) OVER (
        PARTITION BY tenant_id, record_key ORDER BY logged_ts, change_id
    )
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY tenant_id, record_key ORDER BY newness) AS ended
    FROM accepted
    QUALIFY state IS DISTINCT FROM ended
)
SELECT change_id, logged_ts, tenant_id, record_key, status, amount, 1 AS row_sign
FROM changes
WHERE state.live
UNION ALL
SELECT change_id, logged_ts, tenant_id, record_key, ended.status, ended.amount, -1
FROM changes
WHERE ended.live
