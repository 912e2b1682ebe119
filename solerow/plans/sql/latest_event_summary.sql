WITH finite AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM events
), latest AS (
    SELECT * FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_type
        ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST
    ) = 1
)
SELECT event_type, count(*) AS n_keys, sum(round(value * 100)::BIGINT)::BIGINT AS cents
FROM latest
GROUP BY event_type
