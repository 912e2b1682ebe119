WITH versions AS (
    SELECT *, true AS stored FROM record_snapshot
    UNION ALL
    SELECT *, false FROM record_log
)
SELECT * EXCLUDE (stored) FROM versions
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC, stored DESC
) = 1 AND deleted IS NOT TRUE
