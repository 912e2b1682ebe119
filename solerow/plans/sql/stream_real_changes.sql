WITH ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY ver NULLS FIRST, change_id) AS newness,
        {'status': status, 'amount': amount, 'note': note, 'gone': deleted IS TRUE} AS state
    FROM (SELECT DISTINCT * FROM record_log)
), accepted AS (
    SELECT * FROM ranked
    QUALIFY newness = max(newness) OVER (
        PARTITION BY tenant_id, record_key ORDER BY logged_ts, change_id
    )
)
SELECT * EXCLUDE (newness, state) FROM accepted
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tenant_id, record_key ORDER BY newness)
