-- DuckDB lowers a dotted capital I to a plain i; Unicode keeps the dot as a combining mark.
WITH ranked AS (
    SELECT *,
        nullif(lower(replace(nfc_normalize(trim(email, ' ')), chr(304), 'i' || chr(775))), '')
            AS email_key,
        row_number() OVER (
            ORDER BY list_position(['billing', 'signup', 'import'], origin) NULLS LAST,
                updated_ts DESC NULLS LAST,
                user_id DESC
        ) AS place
    FROM user_profiles
)
SELECT min(user_id) AS survivor_id, email_key, count(*) AS n_profiles,
    first(full_name ORDER BY place) FILTER (trim(full_name, ' ') <> '') AS full_name,
    first(phone ORDER BY place) FILTER (trim(phone, ' ') <> '') AS phone,
    first(city ORDER BY place) FILTER (trim(city, ' ') <> '') AS city
FROM ranked
GROUP BY email_key, CASE WHEN email_key IS NULL THEN user_id END
