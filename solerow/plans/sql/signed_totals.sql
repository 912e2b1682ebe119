WITH entries AS (
    SELECT *, sum(row_sign) OVER (PARTITION BY tenant_id, session_id, ver) AS net
    FROM (SELECT DISTINCT * FROM session_states WHERE row_sign IN (1, -1))
), judged AS (
    SELECT *,
        count(DISTINCT [ver]) FILTER (net = 1) OVER (PARTITION BY tenant_id, session_id) AS standing
    FROM entries
)
SELECT tenant_id,
    sum(row_sign)::BIGINT AS net_sessions,
    sum(row_sign::BIGINT * coalesce(page_views, 0))::BIGINT AS net_page_views,
    sum(row_sign::BIGINT * coalesce(active_secs, 0))::BIGINT AS net_active_secs,
    count(DISTINCT [session_id]) FILTER (net NOT IN (0, 1) OR standing > 1) AS n_unbalanced
FROM judged
GROUP BY tenant_id
