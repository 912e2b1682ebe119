WITH days AS (
    SELECT unnest(generate_series(min(logged_ts)::DATE, max(logged_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS logged_day
    FROM record_log
), states AS (
    SELECT logged_day, amount, deleted IS NOT TRUE AS live
    FROM days JOIN record_log ON logged_ts::DATE <= logged_day
    QUALIFY row_number() OVER (
        PARTITION BY logged_day, tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT logged_day,
    count(*) FILTER (live) AS n_live,
    count(*) FILTER (NOT live) AS n_deleted,
    coalesce(sum(amount) FILTER (live), 0)::DECIMAL(22, 2) AS live_amount
FROM states
GROUP BY logged_day
