WITH changes AS (
    SELECT *, row_number() OVER newest_first AS age
    FROM (SELECT DISTINCT * FROM record_log)
    WINDOW newest_first AS (
        PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
    )
    QUALIFY NOT bool_or(deleted IS TRUE) OVER newest_first
)
SELECT tenant_id, record_key,
    first(ver ORDER BY age) AS ver,
    first(status ORDER BY age) FILTER (status IS NOT NULL) AS status,
    first(amount ORDER BY age) FILTER (amount IS NOT NULL) AS amount,
    first(note ORDER BY age) FILTER (note IS NOT NULL) AS note,
    count(*) AS n_changes
FROM changes
GROUP BY tenant_id, record_key
