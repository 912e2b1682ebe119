SELECT * FROM record_log
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, record_key ORDER BY ver NULLS LAST, change_id
) = 1
