WITH versions AS (
    SELECT *, {'status': status, 'amount': amount, 'note': note, 'gone': deleted IS TRUE} AS state
    FROM record_log
    WHERE ver IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, record_key, ver ORDER BY change_id DESC) = 1
), states AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tenant_id, record_key ORDER BY ver)
)
SELECT tenant_id, record_key,
    ver AS from_ver,
    lead(ver) OVER sequence AS to_ver,
    changed_ts AS valid_from,
    lead(changed_ts) OVER sequence AS valid_to,
    status, amount, note,
    lead(ver) OVER sequence IS NULL AS is_current
FROM states
WINDOW sequence AS (PARTITION BY tenant_id, record_key ORDER BY ver)
QUALIFY deleted IS NOT TRUE
