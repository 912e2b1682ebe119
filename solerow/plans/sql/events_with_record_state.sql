WITH firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) = 1
)
SELECT delivery_id, firsts.tenant_id, firsts.record_key,
    CASE WHEN deleted IS NOT TRUE THEN record_log.change_id END AS change_id,
    CASE WHEN deleted IS NOT TRUE THEN record_log.ver END AS ver,
    CASE WHEN deleted IS NOT TRUE THEN record_log.status END AS status
FROM firsts LEFT JOIN record_log
    ON firsts.tenant_id IS NOT DISTINCT FROM record_log.tenant_id
    AND firsts.record_key = record_log.record_key
    AND logged_ts <= received_ts
WHERE firsts.record_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY delivery_id ORDER BY record_log.ver DESC NULLS LAST, record_log.change_id DESC
) = 1
