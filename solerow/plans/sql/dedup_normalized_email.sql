-- DuckDB lowers a dotted capital I to a plain i; Unicode keeps the dot as a combining mark.
WITH keyed AS (
    SELECT *,
        nullif(lower(replace(nfc_normalize(trim(email, ' ')), chr(304), 'i' || chr(775))), '')
            AS email_key
    FROM user_profiles
)
SELECT *, count(*) OVER person AS n_profiles
FROM keyed
WINDOW person AS (PARTITION BY email_key, CASE WHEN email_key IS NULL THEN user_id END)
QUALIFY row_number() OVER (person ORDER BY updated_ts DESC NULLS LAST, user_id DESC) = 1
