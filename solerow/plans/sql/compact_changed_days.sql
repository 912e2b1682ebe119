WITH versions AS (
    SELECT *, true AS stored FROM record_snapshot
    UNION ALL
    SELECT *, false FROM record_log
), judged AS (
    SELECT logged_ts::DATE AS logged_day, stored, row_number() OVER (
        PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC, stored DESC
    ) = 1 AS wins
    FROM versions
)
SELECT logged_day,
    count(*) FILTER (stored) AS n_before,
    count(*) FILTER (stored AND NOT wins) AS n_removed,
    count(*) FILTER (wins AND NOT stored) AS n_added,
    count(*) FILTER (wins) AS n_after,
    n_removed + n_added > 0 AS rewritten
FROM judged
WHERE stored OR wins
GROUP BY logged_day
