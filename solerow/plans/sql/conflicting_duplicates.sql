SELECT event_uid,
    count(*) AS n_deliveries,
    count(DISTINCT (event_ts, tenant_id, user_id, event_type, record_key, amount, props))
        AS n_variants,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [event_ts]) > 1 THEN 'event_ts' END,
        CASE WHEN count(DISTINCT [tenant_id]) > 1 THEN 'tenant_id' END,
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT [record_key]) > 1 THEN 'record_key' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [props]) > 1 THEN 'props' END
    ) AS differing
FROM deliveries
GROUP BY event_uid
HAVING n_variants > 1
