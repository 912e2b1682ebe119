SELECT count(*) AS n_rows,
    count(DISTINCT (tenant_id, event_uid)) AS n_keys,
    n_rows - n_keys AS n_surplus
FROM deliveries
