-- DuckDB lowers a dotted capital I to a plain i; Unicode keeps the dot as a combining mark.
WITH RECURSIVE contacts AS (
    SELECT user_id, unnest([
        'email ' ||
            nullif(lower(replace(nfc_normalize(trim(email, ' ')), chr(304), 'i' || chr(775))), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM user_profiles
), links AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY contact) AS leader
    FROM contacts
    WHERE contact IS NOT NULL
), edges AS (
    SELECT user_id AS one, leader AS other FROM links UNION SELECT leader, user_id FROM links
), reached AS (
    SELECT user_id, user_id AS origin FROM user_profiles
    UNION
    SELECT other, origin FROM reached JOIN edges ON user_id = one WHERE origin < other
), labelled AS (
    SELECT user_id, min(origin) AS survivor_id FROM reached GROUP BY user_id
)
SELECT *, count(*) OVER (PARTITION BY survivor_id) AS cluster_size FROM labelled
