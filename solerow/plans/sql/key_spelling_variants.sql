-- DuckDB lowers a dotted capital I to a plain i; Unicode keeps the dot as a combining mark.
WITH spellings AS (
    SELECT tenant_id, record_key, count(*) AS n FROM record_log GROUP BY ALL
)
SELECT tenant_id,
    lower(replace(nfc_normalize(trim(record_key, ' ')), chr(304), 'i' || chr(775))) AS folded_key,
    count(*) AS n_spellings,
    sum(n)::BIGINT AS n_rows,
    first(record_key ORDER BY n DESC, record_key) AS usual_spelling
FROM spellings
GROUP BY tenant_id, folded_key
HAVING folded_key <> '' AND n_spellings > 1
