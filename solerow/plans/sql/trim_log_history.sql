SELECT * FROM (SELECT DISTINCT * FROM record_log)
WINDOW newest_first AS (
    PARTITION BY tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
)
QUALIFY NOT first_value(deleted IS TRUE AND logged_ts < '2024-01-24') OVER newest_first
    AND (row_number() OVER newest_first = 1 OR logged_ts >= '2024-01-24')
