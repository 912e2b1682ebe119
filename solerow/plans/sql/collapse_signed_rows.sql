WITH netted AS (
    SELECT *, (sum(row_sign) OVER (PARTITION BY session_id, ver))::BIGINT AS net
    FROM (SELECT DISTINCT * FROM session_states WHERE row_sign IN (1, -1))
)
SELECT * FROM netted
WHERE row_sign = sign(net)
QUALIFY row_number() OVER (PARTITION BY session_id, ver ORDER BY logged_ts DESC, entry_id DESC) = 1
