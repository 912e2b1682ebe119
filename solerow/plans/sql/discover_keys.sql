WITH combinations AS (
    SELECT 63 - grouping(session_id, ver, row_sign, tenant_id, page_views, active_secs) AS mask
    FROM session_states
    GROUP BY CUBE (session_id, ver, row_sign, tenant_id, page_views, active_secs)
), qualified AS (
    SELECT mask, count(*) AS n_keys, max(count(*)) OVER () AS n_distinct_rows
    FROM combinations
    WHERE mask > 0
    GROUP BY mask
    QUALIFY 100 * n_keys >= 99 * n_distinct_rows
)
SELECT
    concat_ws(
        ',',
        CASE WHEN mask & 32 > 0 THEN 'session_id' END,
        CASE WHEN mask & 16 > 0 THEN 'ver' END,
        CASE WHEN mask & 8 > 0 THEN 'row_sign' END,
        CASE WHEN mask & 4 > 0 THEN 'tenant_id' END,
        CASE WHEN mask & 2 > 0 THEN 'page_views' END,
        CASE WHEN mask & 1 > 0 THEN 'active_secs' END
    ) AS key_columns,
    n_keys,
    n_distinct_rows
FROM qualified
WHERE NOT EXISTS (
    FROM qualified AS subset
    WHERE subset.mask <> qualified.mask AND subset.mask & qualified.mask = subset.mask
)
