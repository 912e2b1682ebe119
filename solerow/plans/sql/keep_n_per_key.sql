SELECT *, row_number() OVER (
    PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
)::INT AS recency
FROM (SELECT DISTINCT * FROM record_log)
QUALIFY recency <= 3
