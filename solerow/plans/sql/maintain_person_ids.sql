-- DuckDB lowers a dotted capital I to a plain i; Unicode keeps the dot as a combining mark.
WITH RECURSIVE profiles AS (
    SELECT *, row_number() OVER (ORDER BY load_no, user_id) AS age
    FROM (
        SELECT *, CASE
            WHEN updated_ts >= TIMESTAMP '2024-01-01' THEN 3
            WHEN updated_ts >= TIMESTAMP '2023-10-01' THEN 2
            ELSE 1
        END AS load_no
        FROM user_profiles
    )
), registered AS (
    SELECT *, unnest(generate_series(load_no, 3)) AS after_load FROM profiles
), contacts AS (
    SELECT after_load, age, unnest([
        'email ' ||
            nullif(lower(replace(nfc_normalize(trim(email, ' ')), chr(304), 'i' || chr(775))), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM registered
), links AS (
    SELECT after_load, age, min(age) OVER (PARTITION BY after_load, contact) AS leader
    FROM contacts
    WHERE contact IS NOT NULL
), edges AS (
    SELECT after_load, age, leader AS other FROM links
    UNION
    SELECT after_load, leader, age FROM links
), reached AS (
    SELECT after_load, age, age AS origin FROM registered
    UNION
    SELECT after_load, other, origin FROM reached JOIN edges USING (after_load, age)
    WHERE origin < other
), persons AS (
    SELECT after_load, reached.age, arg_min(user_id, reached.origin) AS person
    FROM reached JOIN profiles ON reached.origin = profiles.age
    GROUP BY ALL
)
SELECT user_id, load_no,
    any_value(person) FILTER (after_load = load_no) AS first_person_id,
    any_value(person) FILTER (after_load = 3) AS person_id
FROM profiles JOIN persons USING (age)
GROUP BY ALL
