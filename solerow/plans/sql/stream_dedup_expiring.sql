WITH RECURSIVE numbered AS (
    SELECT *,
        dense_rank() OVER (ORDER BY event_uid) AS key_no,
        row_number() OVER (PARTITION BY event_uid ORDER BY received_ts, delivery_id) AS place,
        count(*) OVER (PARTITION BY event_uid) AS n_rows
    FROM deliveries
), instants AS (
    SELECT key_no, received_ts, min(place) AS place FROM numbered GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT numbered.*, instants.place AS next_place
    FROM numbered ASOF LEFT JOIN instants
        ON numbered.key_no = instants.key_no
        AND numbered.received_ts + INTERVAL 24 HOUR <= instants.received_ts
), kept AS (
    SELECT * FROM linked WHERE place = 1
    UNION ALL
    SELECT linked.* FROM kept
    JOIN linked ON linked.key_no = kept.key_no AND linked.place = kept.next_place
)
SELECT * EXCLUDE (key_no, place, n_rows, next_place) FROM kept
