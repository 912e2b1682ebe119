WITH versions AS (
    SELECT *, true AS stored FROM record_snapshot
    UNION ALL
    SELECT *, false FROM record_log
), was AS (
    SELECT *, deleted IS NOT TRUE AS live FROM record_snapshot
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
    ) = 1
), becomes AS (
    SELECT *, deleted IS NOT TRUE AS live FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC, stored DESC
    ) = 1
)
SELECT becomes.tenant_id, becomes.record_key,
    CASE
        WHEN becomes.live AND was.live IS NOT TRUE THEN 'insert'
        WHEN was.live AND NOT becomes.live THEN 'delete'
        WHEN was.live AND (
            was.status IS DISTINCT FROM becomes.status
            OR was.amount IS DISTINCT FROM becomes.amount
            OR was.note IS DISTINCT FROM becomes.note
        ) THEN 'update'
    END AS change_kind,
    becomes.ver,
    CASE WHEN becomes.live THEN becomes.status END AS status,
    CASE WHEN becomes.live THEN becomes.amount END AS amount,
    CASE WHEN becomes.live THEN becomes.note END AS note
FROM becomes LEFT JOIN was
    ON becomes.tenant_id IS NOT DISTINCT FROM was.tenant_id
    AND becomes.record_key IS NOT DISTINCT FROM was.record_key
WHERE change_kind IS NOT NULL
