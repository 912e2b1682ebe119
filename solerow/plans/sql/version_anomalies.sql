WITH changes AS (
    SELECT tenant_id, record_key, change_id, ver, logged_ts, count(*) AS n_rows
    FROM record_log
    GROUP BY ALL
), compared AS (
    SELECT *,
        lag(ver) OVER (PARTITION BY tenant_id, record_key ORDER BY ver NULLS LAST) AS ver_below,
        max(ver) OVER (PARTITION BY tenant_id, record_key ORDER BY logged_ts, change_id) AS newest
    FROM changes
)
SELECT tenant_id, record_key,
    count(*) AS n_changes,
    sum(n_rows - 1)::BIGINT AS n_replays,
    count(*) FILTER (ver IS NULL) AS n_unversioned,
    count(DISTINCT ver) FILTER (ver = ver_below) AS n_tied,
    count(*) FILTER (ver::HUGEINT - ver_below > 1) AS n_gaps,
    count(*) FILTER (ver < newest) AS n_out_of_order
FROM compared
GROUP BY tenant_id, record_key
HAVING n_replays + n_unversioned + n_tied + n_gaps + n_out_of_order > 0
