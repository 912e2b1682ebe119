WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN props::JSON END AS doc FROM deliveries
), contents AS (
    SELECT *, CASE
        WHEN json_type(doc) = 'OBJECT'
            AND len(json_keys(doc)) = list_unique(json_keys(doc))
            AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.*'))
        THEN list_sort(list_zip(json_keys(doc), json_extract_string(doc, '$.*')))
    END AS members
    FROM parsed
)
SELECT delivery_id, event_uid, props,
    count(*) OVER copies AS n_rows,
    count(DISTINCT [props]) OVER copies AS n_spellings
FROM contents
WINDOW copies AS (PARTITION BY event_uid, members, CASE WHEN members IS NULL THEN props END)
QUALIFY row_number() OVER (copies ORDER BY received_ts, delivery_id) = 1
