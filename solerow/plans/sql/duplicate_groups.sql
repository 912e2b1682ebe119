SELECT tenant_id, event_uid, count(*) AS n_rows FROM deliveries GROUP BY ALL HAVING n_rows > 1
