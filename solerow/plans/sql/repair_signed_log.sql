WITH states AS (
    SELECT session_id, ver, tenant_id, page_views, active_secs, sum(row_sign) AS net
    FROM (SELECT DISTINCT * FROM session_states WHERE row_sign IN (1, -1))
    GROUP BY ALL
), judged AS (
    SELECT *, (net > 0 AND row_number() OVER newest_first = 1)::INT - net AS lacking
    FROM states
    WINDOW newest_first AS (
        PARTITION BY session_id ORDER BY ver DESC, page_views DESC, active_secs DESC, tenant_id DESC
    )
)
SELECT * EXCLUDE (net, lacking), sign(lacking)::INT AS row_sign, abs(lacking)::BIGINT AS n_rows
FROM judged
WHERE lacking <> 0
