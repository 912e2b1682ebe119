SELECT * FROM record_log
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
) = 1
