WITH loads AS (
    SELECT unnest([1, 2, 3]) AS load_no
), appended AS (
    SELECT *, 1 + (logged_ts >= '2024-01-11')::INT + (logged_ts >= '2024-01-21')::INT AS came_with
    FROM record_log
), snapshots AS (
    SELECT load_no AS through, amount, deleted IS NOT TRUE AS live
    FROM loads JOIN appended ON came_with <= load_no
    QUALIFY row_number() OVER (
        PARTITION BY load_no, tenant_id, record_key ORDER BY ver DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT load_no,
    (SELECT count(*) FROM appended WHERE came_with = load_no) AS n_appended,
    (SELECT count(*) FROM appended WHERE came_with = load_no)
        + (SELECT count(*) FROM snapshots WHERE through = load_no - 1) AS n_before,
    (SELECT count(*) FROM snapshots WHERE through = load_no) AS n_after,
    (SELECT count(*) FROM snapshots WHERE through = load_no AND live) AS n_live,
    (SELECT coalesce(sum(amount), 0) FROM snapshots WHERE through = load_no AND live)
        ::DECIMAL(22, 2) AS live_amount
FROM loads
