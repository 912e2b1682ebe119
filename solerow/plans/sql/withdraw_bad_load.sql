WITH versions AS (
    SELECT *, true AS stored, false AS bad FROM record_snapshot
    UNION ALL BY NAME
    SELECT *, false AS stored, logged_ts::DATE = DATE '2024-01-20' AS bad FROM record_log
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant_id, record_key ORDER BY ver DESC, change_id DESC, stored DESC
    ) AS place
    FROM versions
), remaining AS (
    SELECT * FROM ranked WHERE NOT bad
    QUALIFY place = min(place) OVER (PARTITION BY tenant_id, record_key)
)
SELECT gone.tenant_id, gone.record_key, gone.change_id AS withdrawn_id,
    kept.change_id, kept.ver, kept.status, kept.amount, kept.note, kept.deleted
FROM ranked AS gone LEFT JOIN remaining AS kept
    ON gone.tenant_id IS NOT DISTINCT FROM kept.tenant_id
    AND gone.record_key IS NOT DISTINCT FROM kept.record_key
WHERE gone.place = 1 AND gone.bad
